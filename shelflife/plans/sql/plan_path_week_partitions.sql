-- The week directories of partitioned folders.
-- uses: covered_objects, policy_cutoffs
SELECT policy_id, folder, week_id, cutoff_week, coalesce(week_id < cutoff_week, false) AS expired,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes
FROM covered_objects JOIN policy_cutoffs USING (policy_id, route)
WHERE route = 'PATH_WEEK' AND folder IS NOT NULL
GROUP BY ALL
