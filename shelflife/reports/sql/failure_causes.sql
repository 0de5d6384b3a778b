-- The units that are still failing, by their last error with the URIs in it masked.
-- uses: failed_delete_retries
SELECT unit_kind, regexp_replace(last_error, '[a-z0-9]+://[^ ]*', '<uri>', 'g') AS cause, count(*) AS n_units,
       count(DISTINCT policy_id) AS n_policies, sum(n_failures)::BIGINT AS n_failures,
       min(first_failed_at) AS failing_since, min(unit) AS first_unit
FROM failed_delete_retries
GROUP BY ALL
