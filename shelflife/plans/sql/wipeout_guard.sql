-- Policies that expire all their dated units, or count back from a future week.
-- uses: retention_plan, policy_cutoffs, calendar_latest
WITH dated AS (
    SELECT policy_id, coalesce(folder, uri) AS unit
    FROM covered_objects
    WHERE week_id IS NOT NULL OR part_date IS NOT NULL OR route = 'AGED_FILES' AND time_created IS NOT NULL
    UNION SELECT policy_id, partition_spec FROM covered_partitions WHERE week_id IS NOT NULL OR part_date IS NOT NULL
    UNION SELECT policy_id, table_id::VARCHAR FROM plan_aged_tables WHERE created_at IS NOT NULL
)
SELECT policy_id, route, if(n_expired = n_units, 'ALL_EXPIRED', 'FUTURE_WEEK') AS reason, n_units, n_expired
FROM (SELECT policy_id, count(*) AS n_units FROM dated GROUP BY ALL)
JOIN (SELECT policy_id, count(*) AS n_expired FROM retention_plan GROUP BY ALL) USING (policy_id)
JOIN policy_cutoffs c USING (policy_id)
JOIN retention_policies USING (policy_id)
LEFT JOIN calendar_latest USING (date_table)
WHERE n_expired = n_units OR c.latest_week > current_week
