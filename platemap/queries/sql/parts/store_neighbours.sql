-- Each store with the other businesses up to a kilometre away.
SELECT a.id AS store_id, a.longitude AS store_x, a.latitude AS store_y, b.*,
       {ground_distance(a.longitude; a.latitude; b.longitude; b.latitude)} AS distance_m,
       b.longitude BETWEEN a.longitude - 5e-3 AND a.longitude + 5e-3
           AND b.latitude BETWEEN a.latitude - 5e-3 AND a.latitude + 5e-3 AS in_band
FROM {located} a
JOIN {located} b ON b.latitude BETWEEN a.latitude - 9e-3 AND a.latitude + 9e-3
WHERE a.is_chain AND a.id <> b.id AND distance_m <= 1000
