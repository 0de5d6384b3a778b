-- Every object of the manifest with the first reason to withhold it.
-- uses: blocked_rows, wipeout_guard, located_tables, located_partitions
WITH judged AS (
    SELECT *, free AND policy_id NOT IN (SELECT policy_id FROM wipeout_guard) AS guarded
    FROM (SELECT *, plan_row NOT IN (SELECT plan_row FROM blocked_rows) AS free FROM planned_objects)
), kept_tables AS (
    FROM located_tables WHERE full_name NOT IN (SELECT unit FROM judged WHERE guarded AND unit_kind = 'TABLE')
), staying AS (
    SELECT if(s.location IS NULL, rtrim(t.place || '/' || partition_spec, '/'), s.place) AS place
    FROM located_partitions s JOIN kept_tables t USING (table_id)
    WHERE full_name || '/' || partition_spec NOT IN (SELECT unit FROM judged WHERE guarded AND unit_kind = 'PARTITION')
    UNION SELECT place FROM kept_tables ANTI JOIN catalog_partitions USING (table_id)
), in_use AS (
    SELECT uri FROM judged JOIN staying ON bucket_name = split_part(place, '/', 3) WHERE starts_with(uri, place || '/')
)
SELECT bucket_name, object_name, size_bytes,
       CASE WHEN NOT bool_or(free) THEN 'LEGAL_HOLD' WHEN NOT bool_or(guarded) THEN 'HELD_POLICY'
            WHEN uri IN (FROM in_use) THEN 'LIVE_TABLE' ELSE 'DELETE' END AS verdict,
       min(policy_id) FILTER (guarded) AS policy_id
FROM judged
WHERE uri IS NOT NULL
GROUP BY bucket_name, object_name, size_bytes, uri
