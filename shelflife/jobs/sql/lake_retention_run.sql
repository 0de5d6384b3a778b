-- Objects, tables and partitions before and after all policies are applied.
-- uses: retention_plan, delete_manifest
WITH dropped_tables AS (SELECT DISTINCT table_id, true AS table_goes FROM plan_aged_tables WHERE expired),
     dropped_partitions AS (
    SELECT table_id, partition_spec, true AS partition_goes FROM plan_table_week_partitions WHERE expired
    UNION SELECT table_id, partition_spec, true FROM plan_table_date_partitions WHERE expired
)
SELECT 'OBJECTS' AS listing, bucket_name AS scope, count(*) AS n_before, count(*) FILTER (policy_id IS NULL) AS n_after,
       sum(o.size_bytes)::BIGINT AS bytes_before,
       coalesce(sum(o.size_bytes) FILTER (policy_id IS NULL), 0)::BIGINT AS bytes_after
FROM listed_objects o LEFT JOIN delete_manifest USING (bucket_name, object_name)
GROUP BY bucket_name
UNION ALL
SELECT 'TABLES', db_name, count(*), count(*) FILTER (table_goes IS NULL), NULL, NULL
FROM catalog_tables LEFT JOIN dropped_tables USING (table_id)
GROUP BY db_name
UNION ALL
SELECT 'PARTITIONS', db_name, count(*), count(*) FILTER (table_goes IS NULL AND partition_goes IS NULL), NULL, NULL
FROM catalog_partitions
LEFT JOIN catalog_tables USING (table_id)
LEFT JOIN dropped_tables USING (table_id)
LEFT JOIN dropped_partitions USING (table_id, partition_spec)
GROUP BY db_name
