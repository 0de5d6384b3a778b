-- Pairs of folder policies with opposite verdicts on the same objects.
-- uses: covered_objects, removed_objects
WITH removed AS (FROM covered_objects SEMI JOIN removed_objects USING (policy_id, uri)),
     kept AS (FROM covered_objects ANTI JOIN removed_objects USING (policy_id, uri))
SELECT removed.policy_id AS removing_policy_id, kept.policy_id AS keeping_policy_id,
       removed.target = kept.target AS same_target, count(*) AS n_objects, sum(kept.size_bytes)::BIGINT AS n_bytes
FROM removed JOIN kept USING (uri)
GROUP BY ALL
