SELECT record_id, id, url,
       coalesce(violation, CASE WHEN row_number() OVER alike > 1 THEN 'duplicate_id' END)
           AS violation
FROM {checked_records} r
WINDOW alike AS (PARTITION BY url, fetched_at, id, r.violation ORDER BY record_id)
