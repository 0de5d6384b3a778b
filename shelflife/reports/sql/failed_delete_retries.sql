-- The failures of each unit that no success follows.
WITH open_failures AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM deletion_log)
    QUALIFY NOT bool_or(outcome IN ('DELETED', 'MISSING')) OVER (
        PARTITION BY policy_id, unit_kind, unit ORDER BY logged_at DESC, log_id DESC)
)
SELECT policy_id, unit_kind, unit, count(*) AS n_failures, min(logged_at) AS first_failed_at,
       max(logged_at) AS last_failed_at,
       string_split(last(error_text ORDER BY logged_at, log_id), chr(10))[1] AS last_error
FROM open_failures
GROUP BY ALL
