SELECT url,
       {features()}
FROM establishments GROUP BY url
