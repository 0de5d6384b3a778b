-- Objects that only one of the loose and the strict rule deletes.
-- uses: valid_policies, policy_cutoffs, listed_objects, removed_objects
WITH reached AS (
    SELECT policy_id, uri, size_bytes,
           if(route = 'PATH_WEEK', cutoff_week, strftime(DATE '2026-03-18' - kept_days, '%Y%m%d')::INT) AS cutoff,
           string_split(string_split(object_name, '/')[-2], '=')[-1] AS innermost,
           if(route = 'PATH_DAY', replace(innermost, '-', ''), innermost) AS text
    FROM valid_policies JOIN policy_cutoffs USING (policy_id, route) JOIN listed_objects USING (bucket_name)
    WHERE route IN ('PATH_WEEK', 'PATH_DAY') AND starts_with(uri, path)
), deletes AS (
    SELECT policy_id, uri, 'LOOSE_ONLY' AS verdict, size_bytes
    FROM reached
    WHERE regexp_full_match(text, '[0-9]+') AND try_cast(text AS DOUBLE) < cutoff
    UNION ALL
    SELECT policy_id, uri, 'STRICT_ONLY', size_bytes
    FROM removed_objects JOIN policy_validation USING (policy_id)
    WHERE route IN ('PATH_WEEK', 'PATH_DAY')
)
SELECT * FROM deletes QUALIFY count(*) OVER (PARTITION BY policy_id, uri) = 1
