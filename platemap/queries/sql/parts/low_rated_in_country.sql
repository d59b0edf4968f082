-- The businesses that are clustered.
SELECT id, longitude AS x, latitude AS y
FROM {located}
WHERE ratingvalue <= 3
  AND longitude > -19.5 AND longitude < 20.5 AND latitude > 37.5 AND latitude < 65.5
