-- What each folder policy would remove under eight trial durations.
-- uses: valid_policies, policy_cutoffs, calendar_weeks, covered_objects
WITH trials AS (
    SELECT policy_id, route, date_table, archival_cadence, latest_week,
           unnest([1, 2, 4, 8, 15, 26, 52, 90]) AS trial_duration
    FROM valid_policies JOIN policy_cutoffs USING (policy_id, route)
    WHERE contains(target, '/')
), judged AS (
    SELECT policy_id, trial_duration, size_bytes, CASE t.route
        WHEN 'AGED_FILES' THEN time_created < TIMESTAMPTZ '2026-03-18 09:30:00+00'
                                              - to_hours(24 * trial_duration * if(archival_cadence = 'week', 7, 1))
        WHEN 'PATH_DAY' THEN part_date < DATE '2026-03-18' - trial_duration
        ELSE week_id < oldest.fis_week_id END AS goes
    FROM trials t
    LEFT JOIN calendar_weeks newest ON newest.date_table = t.date_table AND newest.fis_week_id = latest_week
    LEFT JOIN calendar_weeks oldest
        ON oldest.date_table = t.date_table AND oldest.week_rank = newest.week_rank + trial_duration - 1
    LEFT JOIN covered_objects USING (policy_id)
)
SELECT policy_id, trial_duration, count(*) FILTER (goes) AS n_objects,
       coalesce(sum(size_bytes) FILTER (goes), 0)::BIGINT AS n_bytes
FROM judged
GROUP BY ALL
