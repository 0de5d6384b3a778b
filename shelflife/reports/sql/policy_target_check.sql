-- Whether the target and the calendar of each valid policy exist.
-- uses: valid_policies, covered_objects, plan_aged_tables, located_tables
WITH stored AS (FROM located_tables WHERE table_type IN ('MANAGED', 'EXTERNAL') AND NOT is_temporary), checked AS (
    SELECT policy_id, route, target,
           CASE WHEN contains(target, '/') THEN
                    CASE WHEN bucket_name NOT IN (SELECT bucket_name FROM lake_objects) THEN 'UNKNOWN_BUCKET'
                         WHEN policy_id IN (SELECT policy_id FROM covered_objects) THEN 'FOUND' ELSE 'EMPTY' END
                WHEN split_part(target, '.', 1) NOT IN (SELECT db_name FROM catalog_tables) THEN 'UNKNOWN_DATABASE'
                WHEN route = 'AGED_TABLES' THEN
                    if(policy_id IN (SELECT policy_id FROM plan_aged_tables), 'FOUND', 'EMPTY')
                WHEN target NOT IN (SELECT full_name FROM stored) THEN 'UNKNOWN_TABLE'
                WHEN target IN (SELECT full_name FROM stored JOIN catalog_partitions USING (table_id)) THEN 'FOUND'
                ELSE 'EMPTY' END AS finding,
           CASE WHEN route IN ('PATH_WEEK', 'SCORE_FOLDERS', 'TABLE_WEEK')
                THEN coalesce(date_table IN (SELECT date_table FROM fiscal_dates), false) END AS calendar_found
    FROM valid_policies
)
SELECT *, starts_with(finding, 'UNKNOWN') OR calendar_found IS FALSE AS is_error
FROM checked
