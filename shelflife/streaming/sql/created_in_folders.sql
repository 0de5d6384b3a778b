-- Every create notification with the directory, week and date that its object has under each policy.
-- uses: valid_policies
WITH created AS (
    SELECT DISTINCT *, 'gs://' || bucket_name || '/' || object_name AS uri
    FROM object_events
    WHERE event_type = 'CREATE'
), covered AS (
    SELECT *, string_split(uri[length(target) + 2:], '/')[:-2] AS directories,
           if(route = 'SCORE_FOLDERS', 'scores_', partition_col || '=') AS opening
    FROM valid_policies JOIN created USING (bucket_name)
    WHERE route IN ('PATH_WEEK', 'PATH_DAY', 'SCORE_FOLDERS') AND starts_with(uri, target || '/')
), placed AS (
    SELECT *, list_position([starts_with(name, opening) FOR name IN directories], true) AS level,
           directories[level][length(opening) + 1:] AS text
    FROM covered
)
SELECT event_id, policy_id, kept_days, event_time, size_bytes,
       target || '/' || array_to_string(directories[:level], '/') AS folder,
       CASE WHEN route != 'PATH_DAY' AND regexp_full_match(text, '[0-9]+') THEN try_cast(text AS INT) END AS week_id,
       CASE WHEN route = 'PATH_DAY' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}')
             AND text >= '0001' THEN try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE END AS part_date
FROM placed
WHERE level = 1 OR level > 1 AND route != 'SCORE_FOLDERS'
