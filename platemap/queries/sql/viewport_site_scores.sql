SELECT viewport_id, cell_row, cell_col, total_cnt AS n_businesses, raw_score, site_score
FROM {scored_viewport_hexagons} WHERE raw_score > 1e-1
