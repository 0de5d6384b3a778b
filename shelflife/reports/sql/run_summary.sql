-- Each run by the final outcomes of its units.
WITH records AS (
    SELECT *, 1 = row_number() OVER (PARTITION BY run_id, policy_id, unit_kind, unit
                                     ORDER BY logged_at DESC, log_id DESC) AS final
    FROM deletion_log
)
SELECT run_id, strftime(min(logged_at) AT TIME ZONE 'UTC', '%y%m%d') AS run_stamp,
       min(logged_at) AS started_at, max(logged_at) AS ended_at, count(DISTINCT policy_id) AS n_policies,
       count(*) FILTER (final AND outcome = 'DELETED') AS n_deleted,
       count(*) FILTER (final AND outcome = 'MISSING') AS n_missing,
       count(*) FILTER (final AND outcome NOT IN ('DELETED', 'MISSING')) AS n_failed,
       coalesce(sum(bytes_freed) FILTER (final AND outcome = 'DELETED'), 0)::BIGINT AS bytes_freed,
       n_failed = 0 AS succeeded
FROM records
GROUP BY run_id
