SELECT viewport_id, floor(xmin)::INT AS x0, floor(ymin)::INT AS y0,
       {ground_distance(x0; y0; xmax; y0)} AS width_m,
       {ground_distance(x0; y0; x0; ymax)} AS height_m,
       greatest(floor(width_m / (2e0 * radius)), 1)::INT AS x_cells,
       greatest(floor(height_m / (2e0 * radius)), 1)::INT AS y_cells,
       3 * sqrt(3) / 2 * pow(radius / 1000, 2) AS cell_km2
FROM {viewport_bounds} WHERE radius > 0
