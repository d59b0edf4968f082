-- The graded hexagons at the standard radius.
SELECT * FROM {scored_hexagons} WHERE radius = 200 AND raw_score > 1e-1
