-- The partition columns of data whose policy names none of them.
-- uses: valid_policies, covered_objects, covered_partitions
WITH levels AS (
    SELECT policy_id, unnest(string_split(uri[length(target) + 2:], '/')[:-2]) AS level
    FROM covered_objects
    WHERE route IN ('PATH_WEEK', 'PATH_DAY')
    UNION
    SELECT policy_id, unnest(string_split(partition_spec, '/')) FROM covered_partitions
), found AS (
    SELECT policy_id, split_part(level, '=', 1) AS found_column, level[length(found_column) + 2:] AS text
    FROM levels
    WHERE contains(level, '=')
)
SELECT policy_id, partition_col, found_column, count(*) AS n_values,
       count(*) FILTER (CASE archival_cadence
           WHEN 'week' THEN regexp_full_match(text, '[0-9]{6}') AND text[5:] BETWEEN '01' AND '53'
           ELSE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND text >= '0001'
                AND try_strptime(replace(text, '-', ''), '%Y%m%d') IS NOT NULL END) AS n_fitting
FROM found JOIN valid_policies USING (policy_id)
GROUP BY policy_id, partition_col, found_column
QUALIFY NOT bool_or(found_column = partition_col) OVER (PARTITION BY policy_id)
