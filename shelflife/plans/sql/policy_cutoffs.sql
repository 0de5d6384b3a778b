-- The cutoff of every policy, or the reason why it has none.
-- uses: policy_validation, valid_policies, loaded_weeks, calendar_weeks
WITH latest AS (SELECT policy_id, max(week_id) AS latest_week FROM loaded_weeks GROUP BY policy_id)
SELECT policy_id, v.route,
       CASE WHEN v.status != 'OK' OR v.route NOT IN ('PATH_WEEK', 'SCORE_FOLDERS', 'TABLE_WEEK') THEN v.status
            WHEN latest_week IS NULL THEN 'NO_DATA'
            WHEN newest.week_rank IS NULL THEN 'OFF_CALENDAR'
            WHEN oldest.week_rank IS NULL THEN 'SHORT_HISTORY'
            ELSE 'OK' END AS status,
       latest_week, oldest.fis_week_id AS cutoff_week,
       CASE WHEN v.route = 'AGED_FILES' THEN TIMESTAMPTZ '2026-03-18 09:30:00+00' - to_hours(24 * kept_days)
            WHEN v.route IN ('PATH_DAY', 'TABLE_DAY', 'AGED_TABLES')
                THEN TIMESTAMPTZ '2026-03-18 00:00:00+00' - to_hours(24 * kept_days) END AS cutoff_time
FROM policy_validation v
LEFT JOIN valid_policies p USING (policy_id)
LEFT JOIN latest USING (policy_id)
LEFT JOIN calendar_weeks newest ON newest.date_table = p.date_table AND newest.fis_week_id = latest_week
LEFT JOIN calendar_weeks oldest
    ON oldest.date_table = p.date_table AND oldest.week_rank = newest.week_rank + p.duration - 1
