WITH newest AS {newest_records}
SELECT * FROM {stored_rows} ANTI JOIN newest USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (record_id) FROM newest
