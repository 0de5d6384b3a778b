-- Every object counted in its bucket's root and in each directory above it.
-- uses: listed_objects
WITH placed AS (
    SELECT *, unnest([''] || [object_name[:i] FOR i IN range(1, length(object_name) + 1)
                              IF object_name[i] = '/']) AS folder
    FROM listed_objects
)
SELECT bucket_name, folder, (length(folder) - length(replace(folder, '/', '')))::INT AS depth, count(*) AS n_objects,
       sum(size_bytes)::BIGINT AS n_bytes,
       coalesce(sum(size_bytes) FILTER (time_created < TIMESTAMPTZ '2025-12-03 09:30:00+00'), 0)::BIGINT AS old_bytes,
       max(time_created) AS newest_created
FROM placed
GROUP BY ALL
