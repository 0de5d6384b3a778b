-- The weeks of every calendar, ranked from the newest.
-- uses: calendar_days
SELECT date_table, fis_week_id,
       (row_number() OVER (PARTITION BY date_table ORDER BY fis_week_id DESC))::INT AS week_rank,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days
FROM calendar_days
WHERE fis_week_id IS NOT NULL
GROUP BY date_table, fis_week_id
