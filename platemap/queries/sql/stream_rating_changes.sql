WITH versions AS (
    SELECT id, fetched_at, ratingvalue FROM {valid_records}
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY record_id) = 1
    UNION ALL
    SELECT id, NULL, ratingvalue FROM establishments)
SELECT id, fetched_at, lag(ratingvalue) OVER in_order AS old_rating, ratingvalue AS new_rating
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at NULLS FIRST)
QUALIFY row_number() OVER in_order > 1 AND old_rating IS DISTINCT FROM new_rating
