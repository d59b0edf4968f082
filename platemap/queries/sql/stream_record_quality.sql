SELECT url, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
       count(*) AS n_records,
       count(violation) AS n_rejected,
       count(*) FILTER (violation IS NULL AND ratingvalue IS NULL) AS n_unrated,
       count(*) FILTER (violation IS NULL AND longitude IS NULL) AS n_unplaced,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 24 HOURS) AS n_late
FROM {checked_records} GROUP BY ALL
