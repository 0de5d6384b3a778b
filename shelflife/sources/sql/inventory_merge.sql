-- The objects whose latest record, listed or notified, is not a delete.
WITH records AS (
    SELECT bucket_name, object_name, size_bytes, time_created, 'LISTING' AS origin, 'CREATE' AS kind, NULL AS event_id
    FROM lake_objects
    UNION ALL
    SELECT bucket_name, object_name, size_bytes, event_time, 'EVENT', event_type, event_id
    FROM object_events
    WHERE event_type IN ('CREATE', 'DELETE')
)
SELECT bucket_name, object_name, size_bytes, time_created, origin
FROM records
QUALIFY kind = 'CREATE' AND 1 = row_number() OVER (
    PARTITION BY bucket_name, object_name ORDER BY time_created DESC NULLS LAST, origin = 'LISTING' DESC, event_id DESC)
