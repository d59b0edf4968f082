SELECT (row_number() OVER (ORDER BY round(raw_score, 9) DESC, cell_id))::INT AS place,
       cell_id, raw_score, site_score, centre_lon, centre_lat
FROM {promising_hexagons}
ANTI JOIN (SELECT longitude, latitude FROM {located} WHERE is_chain)
    ON {ground_distance(centre_lon; centre_lat; longitude; latitude)} <= 200
QUALIFY place <= 100
