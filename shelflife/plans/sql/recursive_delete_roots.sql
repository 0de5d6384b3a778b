-- Each manifest object assigned to its shortest directory without survivors, or else to itself.
-- uses: delete_manifest, listed_objects
WITH beginnings AS (
    SELECT bucket_name, object_name, policy_id IS NOT NULL AS goes,
           unnest([object_name[:i] FOR i IN range(1, length(object_name) + 1) IF object_name[i] = '/']) AS directory
    FROM listed_objects LEFT JOIN delete_manifest USING (bucket_name, object_name)
), clearable AS (
    SELECT * FROM beginnings QUALIFY bool_and(goes) OVER (PARTITION BY bucket_name, directory)
), assigned AS (
    SELECT bucket_name, object_name, size_bytes, arg_min(directory, length(directory)) AS directory
    FROM delete_manifest LEFT JOIN clearable USING (bucket_name, object_name)
    GROUP BY ALL
)
SELECT bucket_name, coalesce(directory, object_name) AS delete_name, if(directory IS NULL, 'FILE', 'DIRECTORY') AS kind,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes
FROM assigned
GROUP BY ALL
