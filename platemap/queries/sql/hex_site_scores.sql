SELECT cell_id AS id, site_score, COLUMNS('^nb_')::INT, trunc(avg_bar)::INT AS avg_bar, radius,
       centre_lon, centre_lat
FROM {promising_hexagons}
