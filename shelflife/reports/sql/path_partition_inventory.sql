-- Objects grouped by their first directory that holds an equals sign.
-- uses: listed_objects
WITH placed AS (
    SELECT *, string_split(object_name, '/')[:-2] AS directories,
           list_position([contains(name, '=') FOR name IN directories], true) AS level
    FROM listed_objects
), named AS (
    SELECT *, array_to_string(['gs://' || bucket_name] || directories[:level - 1], '/') AS root,
           split_part(directories[level], '=', 1) AS column_name, directories[level][length(column_name) + 2:] AS value
    FROM placed
    WHERE level > 0
)
SELECT root, column_name, count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes, max(time_created) AS last_created
FROM named
GROUP BY ALL
