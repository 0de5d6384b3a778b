-- The partitions of week-partitioned tables.
-- uses: covered_partitions, policy_cutoffs
SELECT policy_id, partition_spec, table_id, week_id, cutoff_week, coalesce(week_id < cutoff_week, false) AS expired
FROM covered_partitions JOIN policy_cutoffs USING (policy_id, route)
WHERE route = 'TABLE_WEEK'
