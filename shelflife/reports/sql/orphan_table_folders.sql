-- Objects under a partitioned table that lie under no partition.
-- uses: located_tables, located_partitions, listed_objects
WITH claimed AS (
    SELECT if(s.location IS NULL, rtrim(t.place || '/' || partition_spec, '/'), s.place) AS place
    FROM located_partitions s LEFT JOIN located_tables t USING (table_id)
), unclaimed AS (
    FROM listed_objects ANTI JOIN claimed ON bucket_name = split_part(place, '/', 3) AND starts_with(uri, place || '/')
)
SELECT table_id, regexp_replace(uri, '/[^/]*$', '') AS folder, count(*) AS n_objects,
       sum(size_bytes)::BIGINT AS n_bytes, max(time_created) AS newest_created
FROM unclaimed JOIN located_tables ON bucket_name = split_part(place, '/', 3) AND starts_with(uri, place || '/')
WHERE table_id IN (SELECT table_id FROM catalog_partitions)
GROUP BY ALL
