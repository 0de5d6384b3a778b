-- Units logged as deleted that are still listed.
-- uses: listed_objects, located_tables
WITH deleted AS (
    SELECT unit_kind, unit, max(logged_at) AS deleted_at FROM deletion_log WHERE outcome = 'DELETED' GROUP BY ALL
), catalogued AS (
    SELECT 'TABLE' AS unit_kind, full_name AS unit FROM located_tables
    UNION
    SELECT 'PARTITION', full_name || '/' || partition_spec FROM located_tables JOIN catalog_partitions USING (table_id)
)
SELECT unit_kind, unit, deleted_at,
       if(count(*) FILTER (time_created > deleted_at) = count(*), 'REWRITTEN', 'STILL_THERE') AS finding,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes
FROM deleted JOIN listed_objects ON bucket_name = split_part(unit, '/', 3)
WHERE unit_kind = 'FILE' AND uri = unit OR unit_kind = 'FOLDER' AND starts_with(uri, unit || '/')
GROUP BY unit_kind, unit, deleted_at
UNION ALL
SELECT *, 'IN_CATALOG', NULL, NULL FROM deleted JOIN catalogued USING (unit_kind, unit)
