WITH hits AS (
    SELECT prefix, count(*) AS n, avg(ratingvalue) AS avg_rating,
           arg_min(id, (longitude, id)) AS west_id, arg_min(id, (-longitude, id)) AS east_id
    FROM (SELECT DISTINCT prefix, lower(prefix) || '%' AS pattern FROM name_searches)
    JOIN (SELECT *, lower(businessname) AS name FROM {located}) ON name LIKE pattern
    GROUP BY prefix)
SELECT search_id, coalesce(n, 0) AS n_hits, west_id, east_id, avg_rating
FROM name_searches LEFT JOIN hits USING (prefix)
