-- The levels of every partition spec as typed values.
WITH levels AS (
    SELECT table_id, partition_spec, unnest(string_split(partition_spec, '/')) AS level,
           generate_subscripts(string_split(partition_spec, '/'), 1)::INT AS level_no
    FROM catalog_partitions
), tokens AS (
    SELECT *, split_part(level, '=', 1) AS column_name,
           CASE WHEN contains(level, '=') THEN regexp_extract_all(
               nullif(level[length(column_name) + 2:], '__HIVE_DEFAULT_PARTITION__'),
               '(?s)%[0-9A-Fa-f]{2}|.') END AS raw
    FROM levels
), decoded AS (
    SELECT table_id, partition_spec, level_no, column_name,
           array_to_string([if(length(t) = 3, chr(('0x' || t[2:])::INT), t) FOR t IN raw], '') AS part_value
    FROM tokens
)
SELECT *, CASE WHEN regexp_full_match(part_value, '[0-9]+') THEN try_cast(part_value AS INT) END AS as_number,
       CASE WHEN regexp_full_match(part_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND part_value >= '0001'
            THEN try_strptime(replace(part_value, '-', ''), '%Y%m%d')::DATE END AS as_date
FROM decoded
