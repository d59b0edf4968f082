WITH caught AS (
    SELECT store_id, id, (count(*) OVER (PARTITION BY store_id))::INT AS n
    FROM {store_neighbours} WHERE NOT is_chain AND distance_m <= 200)
SELECT a.store_id AS store_a, b.store_id AS store_b, a.n AS n_a, b.n AS n_b,
       count(*)::INT AS n_shared, count(*) / (a.n + b.n - count(*)) AS overlap
FROM caught a JOIN caught b ON a.id = b.id AND a.store_id < b.store_id
GROUP BY a.store_id, b.store_id, a.n, b.n
