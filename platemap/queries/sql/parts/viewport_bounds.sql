-- The bounds of the usable viewports.
SELECT viewport_id, radius, min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax
FROM {viewport_edges} GROUP BY ALL
