-- The last partition in text order against the latest week.
-- uses: covered_partitions
SELECT policy_id, text_latest,
       CASE WHEN regexp_full_match(split_part(text_latest, '=', 2), '[0-9]+')
            THEN try_cast(split_part(text_latest, '=', 2) AS INT) END AS text_week,
       latest_week, coalesce(text_week = latest_week, false) AS agrees
FROM (SELECT policy_id, max(partition_spec) AS text_latest, max(week_id) AS latest_week
      FROM covered_partitions WHERE route = 'TABLE_WEEK' GROUP BY ALL)
