-- Every partitioned-table policy with each partition of its table, and that partition's week or date.
-- uses: valid_policies, located_tables, located_partitions
WITH covered AS (
    SELECT p.policy_id, p.route, p.target, p.kept_days, s.*,
           [level FOR level IN string_split(s.partition_spec, '/')
                  IF starts_with(level, p.partition_col || '=')][1][length(p.partition_col) + 2:] AS text
    FROM valid_policies p JOIN located_tables t ON t.full_name = p.target JOIN located_partitions s USING (table_id)
    WHERE p.route IN ('TABLE_WEEK', 'TABLE_DAY')
)
SELECT *,
       CASE WHEN route = 'TABLE_WEEK' AND regexp_full_match(text, '[0-9]+') THEN try_cast(text AS INT) END AS week_id,
       CASE WHEN route = 'TABLE_DAY' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}')
             AND text >= '0001' THEN try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE END AS part_date
FROM covered
