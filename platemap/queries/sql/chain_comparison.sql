WITH around AS (
    SELECT anchor_id AS id, count(*) AS n, sum(ratingvalue) AS ratings, count(ratingvalue) AS rated
    FROM {close_neighbours} GROUP BY anchor_id)
SELECT trim(regexp_replace(lower(businessname), ' +', ' ', 'g'), ' ') AS name_key,
       count(*) AS n_outlets, coalesce(sum(n), 0) / count(*) AS avg_neighbours,
       avg(ratingvalue) AS avg_rating, sum(ratings) / sum(rated) AS avg_neighbour_rating
FROM {located} LEFT JOIN around USING (id)
WHERE name_key <> '' GROUP BY name_key HAVING count(*) >= 10
