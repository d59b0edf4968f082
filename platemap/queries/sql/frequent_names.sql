WITH keyed AS (
    SELECT trim(regexp_replace(lower(businessname), ' +', ' ', 'g'), ' ') AS name_key, url
    FROM establishments WHERE name_key <> '')
SELECT name_key, count(*) AS n_outlets, count(DISTINCT url) AS n_feeds
FROM keyed GROUP BY name_key HAVING 500 * count(*) >= (SELECT count(*) FROM keyed)
