SELECT * EXCLUDE (fetched_at),
       CASE WHEN fetched_at IS NULL THEN 'kept'
            WHEN id IN (SELECT id FROM establishments) THEN 'replaced'
            ELSE 'inserted' END AS action
FROM {stream_record_upsert}
