-- The partitions of date-partitioned tables.
-- uses: covered_partitions
SELECT policy_id, partition_spec, table_id, part_date, DATE '2026-03-18' - kept_days AS cutoff_date,
       coalesce(part_date < cutoff_date, false) AS expired
FROM covered_partitions
WHERE route = 'TABLE_DAY'
