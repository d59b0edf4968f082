SELECT * FROM {stored_rows}
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, fetched_at) FROM {valid_records}
WHERE id NOT IN (SELECT id FROM establishments)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
