SELECT r.record_id, s.id AS store_id, r.id, r.ratingvalue, r.fetched_at,
       {ground_distance(r.longitude; r.latitude; s.longitude; s.latitude)} AS distance_m
FROM {valid_records} r
JOIN {located} s ON s.latitude BETWEEN r.latitude - 18e-4 AND r.latitude + 18e-4
WHERE s.is_chain AND r.ratingvalue <= 3 AND r.id <> s.id AND distance_m <= 200
