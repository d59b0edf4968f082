WITH clusters AS (
    SELECT *, cnt / nullif(surface_km, 0) AS kpi_per_km2, 50 / 111195.08e0 AS d
    FROM {hotspot_outlines}
    JOIN (SELECT cluster_id, count(*)::INT AS cnt FROM {dbscan_labels} GROUP BY ALL)
        USING (cluster_id))
SELECT cluster_id AS id, if(surface_km > 0, ntile(5) OVER by_density, NULL)::INT AS bin_num,
       kpi_per_km2, surface_km, cnt,
       xmin - d AS xmin, xmax + d AS xmax, ymin - d AS ymin, ymax + d AS ymax
FROM clusters
WINDOW by_density AS (PARTITION BY surface_km > 0 ORDER BY round(kpi_per_km2, 6), cluster_id)
