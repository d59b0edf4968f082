WITH rings AS (
    SELECT store_id, outer_m,
           {features()}
    FROM (SELECT id AS store_id, unnest([100, 200, 500, 1000]) AS outer_m
          FROM {located} WHERE is_chain)
    LEFT JOIN (SELECT *, [m FOR m IN [100, 200, 500, 1000] IF m >= distance_m][1] AS outer_m
               FROM {store_neighbours}) USING (store_id, outer_m)
    GROUP BY ALL)
SELECT * RENAME (store_id AS id),
       (sum(total_cnt) OVER (PARTITION BY store_id ORDER BY outer_m))::INT AS within_cnt
FROM rings
