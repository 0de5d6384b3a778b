-- The status of every config entry, and the route, target and duration of the valid ones.
WITH checked AS (
    SELECT *, contains(path, '/') AS is_folder, CASE
        WHEN path IS NULL OR archival_cadence IS NULL OR duration IS NULL OR partition_col IS NULL THEN 'BAD_POLICY'
        WHEN archival_cadence NOT IN ('week', 'day') THEN 'UNKNOWN_CADENCE'
        WHEN NOT regexp_full_match(trim(duration, ' '), '[0-9]+')
          OR coalesce(try_cast(duration AS INT), 0) NOT BETWEEN 1 AND 9999 THEN 'INVALID_DURATION'
        WHEN is_folder THEN if(regexp_full_match(rtrim(path, '/'), '(?s)gs://[^/]+/.+'), 'OK', 'BAD_PATH')
        WHEN partition_col = '' THEN if(regexp_full_match(path, '[A-Za-z0-9_]+\.[A-Za-z0-9_*|]+'), 'OK', 'BAD_PATH')
        ELSE if(regexp_full_match(path, '[A-Za-z0-9_]+\.[A-Za-z0-9_]+'), 'OK', 'BAD_PATH') END AS status
    FROM retention_policies
)
SELECT policy_id, status,
       CASE WHEN status != 'OK' THEN NULL
            WHEN partition_col != '' THEN if(is_folder, 'PATH_', 'TABLE_') || upper(archival_cadence)
            WHEN NOT is_folder THEN 'AGED_TABLES'
            WHEN archival_cadence = 'week' AND regexp_matches(path, 'category_scores|category_brand_scores')
                THEN 'SCORE_FOLDERS'
            ELSE 'AGED_FILES' END AS route,
       CASE WHEN status = 'OK' THEN if(is_folder, rtrim(path, '/'), lower(path)) END AS target,
       CASE WHEN status = 'OK' THEN try_cast(duration AS INT) END AS duration
FROM checked
