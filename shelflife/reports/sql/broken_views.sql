-- Views from which a chain of reads leads to a dropped table.
-- uses: plan_aged_tables, located_tables
WITH RECURSIVE edges AS (
    SELECT DISTINCT v.table_id AS reader, t.table_id AS source
    FROM (SELECT table_id, lower(unnest(reads_from)) AS full_name FROM catalog_tables WHERE table_type = 'VIEW') v
    JOIN located_tables t USING (full_name)
), chains AS (
    SELECT table_id, [table_id] AS chain FROM plan_aged_tables WHERE expired
    UNION
    SELECT reader, list_append(chain, reader)
    FROM chains JOIN edges ON source = table_id
    WHERE NOT list_contains(chain, reader)
)
SELECT table_id, full_name AS view_name, min(len(chain) - 1)::INT AS hops, count(DISTINCT chain[1]) AS n_dropped
FROM chains JOIN located_tables USING (table_id)
WHERE len(chain) > 1
GROUP BY ALL
