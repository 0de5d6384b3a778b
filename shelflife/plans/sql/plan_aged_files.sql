-- The files that have outlived their policy.
-- uses: covered_objects
SELECT policy_id, uri, size_bytes, time_created,
       TIMESTAMPTZ '2026-03-18 09:30:00+00' - to_hours(24 * kept_days) AS cutoff_time
FROM covered_objects
WHERE route = 'AGED_FILES' AND time_created < cutoff_time
