-- The score rows that remain under a 15-week window.
-- uses: calendar_weeks
WITH weeks AS (FROM calendar_weeks WHERE date_table = 'mart_retail.dates'),
     cutoff AS (
    SELECT fis_week_id
    FROM weeks
    WHERE week_rank = 14 + (SELECT min(week_rank) FROM weeks JOIN score_rows ON cadence_week = fis_week_id)
)
SELECT cadence_week, count(*) AS n_rows, count(DISTINCT score_id) AS n_ids, max(scored_at) AS last_scored
FROM score_rows
WHERE (cadence_week >= 0 AND cadence_week < (FROM cutoff)) IS NOT TRUE
GROUP BY ALL
