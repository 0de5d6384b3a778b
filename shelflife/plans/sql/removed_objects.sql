-- Every policy with each object that one of its plan rows removes.
-- uses: retention_plan, listed_objects
SELECT DISTINCT p.policy_id, o.*
FROM retention_plan p JOIN listed_objects o ON o.bucket_name = split_part(p.location, '/', 3)
WHERE if(p.unit_kind = 'FILE', o.uri = p.location, starts_with(o.uri, p.location || '/'))
