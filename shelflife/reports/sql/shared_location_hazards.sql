-- Dropped and staying tables whose folders overlap.
-- uses: plan_aged_tables, located_tables
WITH tables AS (
    SELECT table_id, place, split_part(place, '/', 3) AS bucket_name,
           table_id IN (SELECT table_id FROM plan_aged_tables WHERE expired) AS goes
    FROM located_tables
)
SELECT d.table_id AS dropped_table_id, k.table_id AS kept_table_id,
       CASE WHEN d.place = k.place THEN 'SAME' WHEN starts_with(k.place, d.place || '/') THEN 'CONTAINS'
            WHEN starts_with(d.place, k.place || '/') THEN 'INSIDE' END AS relation,
       d.place AS dropped_location, k.place AS kept_location
FROM tables d JOIN tables k USING (bucket_name)
WHERE d.goes AND NOT k.goes AND relation IS NOT NULL
