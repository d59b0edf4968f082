-- The stores' catchments with their features and score.
WITH counted AS (SELECT *, pi() * pow(2e-1, 2) AS km2 FROM {catchment_profile}),
{scored_by(id)}
