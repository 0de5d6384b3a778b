-- Each manifest object with its last change after the listing.
-- uses: delete_manifest, listed_objects
SELECT o.bucket_name, o.object_name,
       CASE e.event_type WHEN 'CREATE' THEN 'REWRITTEN' WHEN 'DELETE' THEN 'ALREADY_GONE' ELSE 'PROCEED' END AS verdict,
       e.event_time AS changed_at
FROM delete_manifest JOIN listed_objects o USING (bucket_name, object_name)
LEFT JOIN (FROM object_events WHERE event_type IN ('CREATE', 'DELETE')) e
    ON e.bucket_name = o.bucket_name AND e.object_name = o.object_name
   AND e.event_time > coalesce(o.time_created, '-infinity')
QUALIFY 1 = row_number() OVER (PARTITION BY o.uri ORDER BY e.event_time DESC, e.event_id DESC)
