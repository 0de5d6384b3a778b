-- What each config's newest usable revision does to its entries.
-- uses: config_load
WITH newest AS (
    SELECT config_name, revision_id
    FROM config_revisions
    WHERE revision_id IN (SELECT revision_id FROM config_load WHERE state != 'UNREADABLE')
    QUALIFY 1 = row_number() OVER (PARTITION BY config_name ORDER BY submitted_at DESC, revision_id DESC)
), afterwards AS (
    SELECT config_name, entry_key, [date_table, path, archival_cadence, duration, partition_col] AS new_values
    FROM newest JOIN config_load USING (revision_id)
    WHERE state = 'ENTRY'
    UNION ALL
    SELECT config_name, entry_key, [date_table, path, archival_cadence, duration, partition_col]
    FROM retention_policies ANTI JOIN newest USING (config_name)
), paired AS (
    SELECT *, [date_table, path, archival_cadence, duration, partition_col] AS old_values,
           coalesce(new_values, old_values) AS shown
    FROM retention_policies FULL JOIN afterwards USING (config_name, entry_key)
)
SELECT config_name, entry_key,
       CASE WHEN policy_id IS NULL THEN 'INSERT' WHEN new_values IS NULL THEN 'DELETE'
            WHEN old_values IS DISTINCT FROM new_values THEN 'UPDATE' ELSE 'KEEP' END AS action,
       policy_id AS old_policy_id, shown[1] AS date_table, shown[2] AS path, shown[3] AS archival_cadence,
       shown[4] AS duration, shown[5] AS partition_col
FROM paired
