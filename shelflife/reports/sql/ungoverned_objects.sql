-- The objects under no place that a valid policy governs.
-- uses: valid_policies, located_tables, covered_partitions, plan_aged_tables, listed_objects
WITH governed AS (
    SELECT target AS place FROM valid_policies WHERE contains(target, '/')
    UNION SELECT place FROM valid_policies JOIN located_tables ON full_name = target WHERE partition_col != ''
    UNION SELECT place FROM covered_partitions
    UNION SELECT place FROM plan_aged_tables JOIN located_tables USING (table_id)
)
SELECT *
FROM listed_objects ANTI JOIN governed ON bucket_name = split_part(place, '/', 3) AND starts_with(uri, place || '/')
