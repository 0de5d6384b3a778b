-- Live files that are due by the time of the last notification.
-- uses: inventory_merge, valid_policies
SELECT policy_id, 'gs://' || bucket_name || '/' || object_name AS uri,
       time_created + to_hours(24 * kept_days) AS due_at, size_bytes
FROM valid_policies JOIN inventory_merge USING (bucket_name)
WHERE route = 'AGED_FILES' AND starts_with(uri, target || '/')
  AND due_at < (SELECT greatest(max(event_time), TIMESTAMPTZ '2026-03-18 09:30:00+00') FROM object_events)
