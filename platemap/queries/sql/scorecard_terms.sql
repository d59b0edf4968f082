WITH cell_values AS (
    SELECT * FROM (SELECT cell_id, raw_score, COLUMNS('^nb_')::DOUBLE, avg_bar
                   FROM {scored_hexagons} WHERE radius = 200)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^nb_|^avg_bar'))))
SELECT cell_id, c.feature, x AS feature_value, segment_id,
       coalesce(slope * coalesce(x, 0) + intercept, 0) AS term, raw_score
FROM cell_values c
LEFT JOIN model_segments m ON m.feature = c.feature
    AND {piece_matches()}
QUALIFY row_number() OVER (PARTITION BY cell_id, c.feature ORDER BY seq, segment_id) = 1
