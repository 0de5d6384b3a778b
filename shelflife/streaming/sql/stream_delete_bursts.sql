-- Creates and deletes per bucket and hour.
SELECT bucket_name, date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (event_type = 'CREATE') AS n_creates, count(*) FILTER (event_type = 'DELETE') AS n_deletes,
       coalesce(sum(size_bytes) FILTER (event_type = 'CREATE'), 0)::BIGINT AS bytes_created, n_deletes >= 10 AS burst
FROM (SELECT DISTINCT * FROM object_events WHERE event_type IN ('CREATE', 'DELETE'))
GROUP BY bucket_name, hour_start
