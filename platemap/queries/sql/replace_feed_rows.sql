WITH latest AS (SELECT url, max(fetched_at) AS fetched_at FROM feed_records GROUP BY url),
staying AS (SELECT * FROM {stored_rows} ANTI JOIN latest USING (url))
SELECT * FROM staying
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, fetched_at) FROM {valid_records} JOIN latest USING (url, fetched_at)
WHERE id NOT IN (SELECT id FROM staying)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY url, record_id) = 1
