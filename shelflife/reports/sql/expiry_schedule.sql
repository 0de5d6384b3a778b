-- The daily run that removes each object under a clock-driven folder policy.
-- uses: covered_objects
WITH due AS (
    SELECT policy_id, size_bytes,
           if(route = 'PATH_DAY', part_date, (time_created AT TIME ZONE 'UTC' - INTERVAL '9 hours 30 minutes')::DATE)
               + kept_days + 1 AS first_date
    FROM covered_objects
    WHERE route IN ('PATH_DAY', 'AGED_FILES')
), days AS (
    SELECT policy_id, if(first_date < DATE '2026-03-18', DATE '2026-03-18', first_date) AS run_date,
           count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes
    FROM due
    GROUP BY ALL
)
SELECT *, (SELECT coalesce(sum(n_bytes), 0)::BIGINT FROM days later
           WHERE later.policy_id = days.policy_id AND coalesce(later.run_date > days.run_date, true)) AS bytes_left
FROM days
WHERE run_date IS NOT NULL
