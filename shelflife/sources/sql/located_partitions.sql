-- Partitions with their folder if it lies below the root of a bucket.
SELECT *,
       CASE WHEN regexp_full_match(rtrim(location, '/'), '(?s)gs://[^/]+/.+') THEN rtrim(location, '/') END AS place
FROM catalog_partitions
