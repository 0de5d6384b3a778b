-- Missing weeks within each kept window, and the lag of its latest week.
-- uses: policy_cutoffs, calendar_weeks, calendar_latest, loaded_weeks
SELECT c.policy_id, c.latest_week, c.cutoff_week, count(*) FILTER (l.week_id IS NULL) AS n_missing,
       min(w.fis_week_id) FILTER (l.week_id IS NULL) AS first_missing,
       min(w.week_rank) - min(now.week_rank) AS weeks_behind
FROM policy_cutoffs c
JOIN retention_policies p USING (policy_id)
JOIN calendar_latest USING (date_table)
JOIN calendar_weeks w ON w.date_table = p.date_table AND w.fis_week_id BETWEEN c.cutoff_week AND c.latest_week
LEFT JOIN calendar_weeks now ON now.date_table = p.date_table AND now.fis_week_id = current_week
LEFT JOIN loaded_weeks l ON l.policy_id = c.policy_id AND l.week_id = w.fis_week_id
GROUP BY ALL
