-- How far each calendar reaches.
-- uses: calendar_days
SELECT date_table, max(day) AS latest_date, max(fis_week_id) AS latest_week,
       max(fis_week_id) FILTER (day = DATE '2026-03-18') AS current_week,
       max(day) - min(day) + 1 - count(DISTINCT day) AS missing_days
FROM calendar_days
GROUP BY date_table
