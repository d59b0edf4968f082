WITH edges AS {outline_edges},
sides AS (
    SELECT *, longitude - x1 AS px, latitude - y1 AS py, x2 - x1 AS dx, y2 - y1 AS dy,
           greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy))) AS t
    FROM (SELECT cluster_id, min(x1) - 1e-3 AS xmin, max(x1) + 1e-3 AS xmax,
                 min(y1) - 1e-3 AS ymin, max(y1) + 1e-3 AS ymax FROM edges GROUP BY ALL)
    JOIN {located} ON longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax
    JOIN edges USING (cluster_id)),
covered AS (
    SELECT cluster_id, id, ratingvalue, is_chain FROM sides GROUP BY ALL
    HAVING count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND px < dx * py / dy) % 2 = 1
        OR min(sqrt(pow(px - t * dx, 2) + pow(py - t * dy, 2))) <= 50 / 111195.08e0)
SELECT cluster_id, count(id)::INT AS n_businesses, count(ratingvalue)::INT AS n_rated,
       (count(*) FILTER (ratingvalue <= 3))::INT AS n_low,
       (count(*) FILTER (is_chain))::INT AS n_stores, n_low / nullif(n_rated, 0) AS low_share
FROM (SELECT DISTINCT cluster_id FROM {dbscan_labels} WHERE cluster_id > 0)
LEFT JOIN covered USING (cluster_id) GROUP BY cluster_id
