-- Partitions without any object that holds data.
-- uses: located_partitions, listed_objects
SELECT table_id, partition_spec, place AS location, count(*) FILTER (starts_with(uri, place || '/')) AS n_markers,
       CASE WHEN num_rows >= 0 THEN num_rows END AS claimed_rows
FROM located_partitions LEFT JOIN listed_objects ON bucket_name = split_part(place, '/', 3)
WHERE place IS NOT NULL
GROUP BY table_id, partition_spec, place, num_rows
HAVING count(*) FILTER (starts_with(uri, place || '/') AND size_bytes > 0) = 0
