-- Objects created in a directory that is already past its cutoff.
-- uses: created_in_folders, policy_cutoffs
SELECT event_id, policy_id, folder, event_time, size_bytes
FROM created_in_folders JOIN policy_cutoffs USING (policy_id)
WHERE week_id < cutoff_week OR part_date < DATE '2026-03-18' - kept_days
