-- The current version of each delivered business.
SELECT * FROM {valid_records}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id) = 1
