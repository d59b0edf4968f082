SELECT url, measure, count(*) AS n_rows, avg(value) AS observed, avg(norm) AS expected,
    CASE WHEN expected > 0 THEN observed / expected END AS ratio
FROM (
    SELECT *, avg(value) OVER (PARTITION BY businesstype, measure) AS norm
    FROM establishments UNPIVOT (value FOR measure IN (ratingvalue, scoreh, scores, scorem))
    WHERE url IS NOT NULL
)
GROUP BY url, measure
