-- The merged listing summed up per bucket.
-- uses: inventory_merge
SELECT bucket_name, count(*) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes,
       count(*) FILTER (origin = 'EVENT') AS n_from_events, max(time_created) AS newest_created
FROM inventory_merge
GROUP BY ALL
