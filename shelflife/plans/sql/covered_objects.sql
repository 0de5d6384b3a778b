-- Every folder policy with each object under it, and the directory, week and date that the object has for it.
-- uses: valid_policies, listed_objects
WITH covered AS (
    SELECT p.policy_id, p.route, p.target, p.kept_days, o.*,
           string_split(o.uri[length(p.target) + 2:], '/')[:-2] AS directories,
           if(p.route = 'SCORE_FOLDERS', 'scores_', p.partition_col || '=') AS opening
    FROM valid_policies p JOIN listed_objects o ON p.bucket_name = o.bucket_name AND starts_with(o.uri, p.target || '/')
), placed AS (
    SELECT *, CASE WHEN route = 'AGED_FILES' THEN NULL
                   WHEN route = 'SCORE_FOLDERS' THEN CASE WHEN starts_with(directories[1], opening) THEN 1 END
                   ELSE list_position([starts_with(name, opening) FOR name IN directories], true) END AS level,
           directories[level][length(opening) + 1:] AS text
    FROM covered
)
SELECT policy_id, route, target, kept_days, uri, size_bytes, time_created,
       CASE WHEN level > 0 THEN target || '/' || array_to_string(directories[:level], '/') END AS folder,
       CASE WHEN route != 'PATH_DAY' AND regexp_full_match(text, '[0-9]+') THEN try_cast(text AS INT) END AS week_id,
       CASE WHEN route = 'PATH_DAY' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}')
             AND text >= '0001' THEN try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE END AS part_date
FROM placed
