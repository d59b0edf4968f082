-- The records that pass the row rules, with the point that they would be stored with.
SELECT id, businessname, businesstype, ratingvalue, latitude, longitude,
       scoreh, scores, scorem, url,
       longitude AS pt_x, latitude AS pt_y, record_id, fetched_at
FROM {checked_records}
WHERE violation IS NULL
