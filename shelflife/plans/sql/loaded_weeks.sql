-- The weeks for which each policy has a directory or partition.
-- uses: covered_objects, covered_partitions
SELECT policy_id, week_id FROM covered_objects WHERE week_id IS NOT NULL
UNION
SELECT policy_id, week_id FROM covered_partitions WHERE week_id IS NOT NULL
