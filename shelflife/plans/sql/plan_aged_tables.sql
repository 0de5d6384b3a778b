-- The stored tables that match a policy's pattern.
-- uses: valid_policies
SELECT policy_id, table_id, table_name,
       CASE WHEN regexp_full_match(created_time, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} '
                                                 || '[0-9]{2}:[0-9]{2}:[0-9]{2} UTC [0-9]{4}')
             AND created_time NOT LIKE '% 0000'
            THEN try_strptime(created_time[5:], '%b %d %H:%M:%S UTC %Y') AT TIME ZONE 'UTC' END AS created_at,
       DATE '2026-03-18' - kept_days AS cutoff_date,
       coalesce(created_at < cutoff_date::TIMESTAMP AT TIME ZONE 'UTC', false) AS expired
FROM valid_policies JOIN catalog_tables ON db_name = split_part(target, '.', 1)
WHERE route = 'AGED_TABLES' AND table_type IN ('MANAGED', 'EXTERNAL') AND NOT is_temporary
  AND regexp_full_match(table_name, '(?s)' || replace(split_part(target, '.', 2), '*', '.*'))
