SELECT min(id) AS first_id, longitude, latitude, count(*) AS n_businesses,
       count(*) FILTER (ratingvalue <= 3) AS n_low, count(DISTINCT url) AS n_feeds,
       first(businesstype ORDER BY alike DESC, businesstype) AS top_type
FROM (SELECT *, count(businesstype) OVER (PARTITION BY longitude, latitude, businesstype) AS alike
      FROM {located})
GROUP BY longitude, latitude HAVING count(*) >= 5
