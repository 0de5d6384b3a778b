-- The plan summed up per policy, per config and in total.
-- uses: retention_plan, removed_objects, located_tables
WITH members AS (
    SELECT 'POLICY' AS scope, config_name, policy_id, policy_id AS member FROM retention_policies
    UNION ALL SELECT 'CONFIG', config_name, NULL, policy_id FROM retention_policies
    UNION ALL SELECT 'TOTAL', NULL, NULL, policy_id FROM retention_policies
    UNION ALL SELECT 'TOTAL', NULL, NULL, NULL
), partition_rows AS (
    SELECT 'PARTITION' AS unit_kind, full_name || '/' || partition_spec AS unit, num_rows
    FROM catalog_partitions JOIN located_tables USING (table_id)
    WHERE num_rows >= 0
), items AS (
    SELECT DISTINCT scope, config_name, m.policy_id, unit_kind, unit, num_rows
    FROM members m LEFT JOIN retention_plan p ON p.policy_id = member LEFT JOIN partition_rows USING (unit_kind, unit)
    UNION ALL BY NAME
    SELECT DISTINCT scope, config_name, m.policy_id, uri, size_bytes
    FROM members m JOIN removed_objects r ON r.policy_id = member
)
SELECT scope, config_name, policy_id, count(unit) AS n_units, count(uri) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes, coalesce(sum(num_rows), 0)::BIGINT AS n_table_rows
FROM items
GROUP BY ALL
