-- Every valid policy with the objects that no other policy removes.
-- uses: valid_policies, delete_manifest
SELECT policy_id, route, target, count(object_name) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes
FROM valid_policies LEFT JOIN (FROM delete_manifest WHERE n_policies = 1) USING (policy_id)
GROUP BY ALL
