-- Every unit that some policy expires.
-- uses: plan_path_week_partitions, plan_path_date_partitions, plan_score_folders, plan_aged_files
-- uses: plan_table_week_partitions, plan_table_date_partitions, plan_aged_tables
WITH folders AS (
    SELECT policy_id, folder FROM plan_path_week_partitions WHERE expired
    UNION ALL SELECT policy_id, folder FROM plan_path_date_partitions WHERE expired
    UNION ALL SELECT policy_id, folder FROM plan_score_folders WHERE expired
), partitions AS (
    SELECT policy_id, table_id, partition_spec FROM plan_table_week_partitions WHERE expired
    UNION ALL SELECT policy_id, table_id, partition_spec FROM plan_table_date_partitions WHERE expired
), units AS (
    SELECT policy_id, folder AS unit, 'FOLDER' AS unit_kind, folder AS location FROM folders
    UNION ALL
    SELECT policy_id, uri, 'FILE', uri FROM plan_aged_files
    UNION ALL
    SELECT policy_id, full_name || '/' || partition_spec, 'PARTITION', s.place
    FROM partitions JOIN located_partitions s USING (table_id, partition_spec) JOIN located_tables USING (table_id)
    UNION ALL
    SELECT policy_id, full_name, 'TABLE', place FROM plan_aged_tables JOIN located_tables USING (table_id) WHERE expired
)
SELECT policy_id, unit, route, unit_kind, location
FROM units JOIN policy_validation USING (policy_id)
