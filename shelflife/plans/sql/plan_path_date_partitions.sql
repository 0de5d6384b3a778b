-- The date directories of partitioned folders.
-- uses: covered_objects
SELECT policy_id, folder, part_date, DATE '2026-03-18' - kept_days AS cutoff_date,
       coalesce(part_date < DATE '2026-03-18' - kept_days, false) AS expired,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes
FROM covered_objects
WHERE route = 'PATH_DAY' AND folder IS NOT NULL
GROUP BY ALL
