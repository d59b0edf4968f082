WITH RECURSIVE links AS (
    SELECT store_id AS a, id AS b FROM {store_neighbours} WHERE is_chain AND distance_m <= 400),
reached(id, origin) AS (
    SELECT id, id FROM {located} WHERE is_chain
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b),
networks AS (SELECT id, min(origin) AS network_id FROM reached GROUP BY id)
SELECT *, (count(*) OVER (PARTITION BY network_id))::INT AS n_stores,
       (SELECT count(*)::INT FROM links WHERE a = id) AS n_links
FROM networks
