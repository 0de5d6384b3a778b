-- The partitions and unpartitioned tables that stay, with the data that the manifest deletes under them.
-- uses: retention_plan, delete_manifest, located_tables, located_partitions
WITH kept_tables AS (
    SELECT * FROM located_tables WHERE full_name NOT IN (SELECT unit FROM retention_plan WHERE unit_kind = 'TABLE')
), staying AS (
    SELECT table_id, 'PARTITION' AS unit_kind, full_name || '/' || partition_spec AS unit,
           if(s.location IS NULL, rtrim(t.place || '/' || partition_spec, '/'), s.place) AS location
    FROM located_partitions s JOIN kept_tables t USING (table_id)
    WHERE full_name || '/' || partition_spec NOT IN (SELECT unit FROM retention_plan WHERE unit_kind = 'PARTITION')
    UNION ALL
    SELECT table_id, 'TABLE', full_name, place FROM kept_tables ANTI JOIN catalog_partitions USING (table_id)
)
SELECT staying.*, min(policy_id) AS policy_id, count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes
FROM staying JOIN delete_manifest ON bucket_name = split_part(location, '/', 3)
WHERE size_bytes > 0 AND starts_with('gs://' || bucket_name || '/' || object_name, location || '/')
GROUP BY ALL
