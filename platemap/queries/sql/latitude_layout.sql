SELECT floor(latitude)::INT AS band, count(*) AS n_rows,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(id) AS min_id, max(id) AS max_id
FROM (SELECT id, if(abs(latitude) <= 90, latitude, NULL) AS latitude FROM establishments)
GROUP BY band
