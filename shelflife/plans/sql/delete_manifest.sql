-- Every removed object once.
-- uses: removed_objects
SELECT bucket_name, object_name, size_bytes, min(policy_id) AS policy_id, count(*) AS n_policies
FROM removed_objects
GROUP BY ALL
