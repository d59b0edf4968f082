SELECT viewport_id, count(id) AS n_in_box, count(pt) AS n_located
FROM {viewport_bounds}
LEFT JOIN establishments ON longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax
GROUP BY viewport_id
