SELECT cell_id, total_cnt AS n_businesses, COLUMNS('^nb_')::INT, avg_bar
FROM {scored_hexagons} WHERE radius = 200
