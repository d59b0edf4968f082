WITH rings AS (
    SELECT viewport_id, part, ring,
           abs(sum({edge_km2()})) AS km2
    FROM {viewport_edges} GROUP BY ALL),
totals AS (
    SELECT viewport_id, max(part)::INT AS n_polygons, count(*)::INT AS n_rings,
           sum(if(ring = 1, km2, -km2)) AS area_km2
    FROM rings GROUP BY ALL)
SELECT viewport_id, n_rings IS NOT NULL AS usable, n_polygons, n_rings,
       xmin, xmax, ymin, ymax, area_km2
FROM viewports LEFT JOIN totals USING (viewport_id) LEFT JOIN {viewport_bounds} USING (viewport_id)
