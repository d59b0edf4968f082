WITH outlines AS (
    SELECT cluster_id, min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax,
           abs(sum({edge_km2()})) AS km2
    FROM {outline_edges} GROUP BY cluster_id)
SELECT cluster_id, count(DISTINCT (x, y))::INT AS n_positions, coalesce(km2, 0) AS surface_km,
       xmin, xmax, ymin, ymax
FROM {dbscan_labels} JOIN {low_rated_in_country} USING (id) LEFT JOIN outlines USING (cluster_id)
WHERE cluster_id > 0 GROUP BY ALL
