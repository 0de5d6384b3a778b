-- The listed objects that were last deleted after the run although the manifest spares them.
-- uses: listed_objects, delete_manifest
WITH last_events AS (
    SELECT bucket_name, object_name, event_type, event_time
    FROM object_events
    WHERE event_type IN ('CREATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_name ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT bucket_name, (event_time AT TIME ZONE 'UTC')::DATE AS deleted_on, count(*) AS n_objects,
       sum(size_bytes)::BIGINT AS n_bytes, min(uri) AS first_uri
FROM listed_objects
JOIN last_events USING (bucket_name, object_name)
ANTI JOIN delete_manifest USING (bucket_name, object_name)
WHERE event_type = 'DELETE' AND event_time > greatest(time_created, TIMESTAMPTZ '2026-03-18 09:30:00+00')
GROUP BY ALL
