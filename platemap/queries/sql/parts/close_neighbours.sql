-- Each located business with the others up to 200 metres away.
SELECT a.id AS anchor_id, b.*
FROM {located} a
JOIN {located} b ON b.latitude BETWEEN a.latitude - 18e-4 AND a.latitude + 18e-4
WHERE a.id <> b.id
  AND {ground_distance(a.longitude; a.latitude; b.longitude; b.latitude)} <= 200
