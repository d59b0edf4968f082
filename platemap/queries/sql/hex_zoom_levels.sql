SELECT radius, cell_id, total_cnt AS n_businesses, raw_score, site_score FROM {scored_hexagons}
