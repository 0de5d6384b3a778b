-- Week cutoffs before and after the notified objects are added.
-- uses: created_in_folders, covered_objects, policy_cutoffs
WITH folders AS (
    SELECT policy_id, folder, week_id FROM covered_objects
    UNION
    SELECT policy_id, folder, week_id FROM created_in_folders
), latest AS (
    SELECT policy_id, max(week_id) AS latest_week FROM folders GROUP BY ALL
)
SELECT policy_id, start.cutoff_week AS start_cutoff, latest.latest_week, oldest.fis_week_id AS cutoff_week,
       count(*) FILTER (week_id < oldest.fis_week_id AND (week_id < start.cutoff_week) IS NOT TRUE) AS n_newly_expired
FROM valid_policies p
JOIN policy_cutoffs start USING (policy_id, route)
LEFT JOIN latest USING (policy_id)
LEFT JOIN folders USING (policy_id)
LEFT JOIN calendar_weeks newest ON newest.date_table = p.date_table AND newest.fis_week_id = latest.latest_week
LEFT JOIN calendar_weeks oldest
    ON oldest.date_table = p.date_table AND oldest.week_rank = newest.week_rank + p.duration - 1
WHERE route IN ('PATH_WEEK', 'SCORE_FOLDERS')
GROUP BY ALL
