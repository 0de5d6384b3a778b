-- One row per revision and entry key. At every level, the last of a repeated key counts.
WITH documents AS (
    SELECT revision_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM config_revisions
), top_fields AS (
    SELECT revision_id,
           list_filter(json_extract(body, '$.*'), lambda v, i: json_keys(body)[i] = 'date_table')[-1] AS date_table,
           list_filter(json_extract(body, '$.*'), lambda v, i: json_keys(body)[i] = 'archival_list')[-1] AS entries
    FROM documents
), members AS (
    SELECT revision_id, date_table ->> '$' AS date_table, unnest(json_keys(entries)) AS entry_key,
           unnest(json_extract(entries, '$.*')) AS entry, generate_subscripts(json_keys(entries), 1) AS position
    FROM top_fields
    WHERE json_type(entries) = 'OBJECT'
), entries AS (
    SELECT *, list_reverse(json_keys(entry)) AS names, list_reverse(json_extract_string(entry, '$.*')) AS texts
    FROM members
    QUALIFY position = max(position) OVER (PARTITION BY revision_id, entry_key)
)
SELECT revision_id, entry_key,
       CASE WHEN entry_key IS NOT NULL THEN 'ENTRY' WHEN json_type(t.entries) = 'OBJECT' THEN 'EMPTY'
            ELSE 'UNREADABLE' END AS state,
       e.date_table,
       texts[list_position(names, 'path')] AS path,
       texts[list_position(names, 'archival_cadence')] AS archival_cadence,
       texts[list_position(names, 'duration')] AS duration,
       texts[list_position(names, 'partition')] AS partition_col
FROM top_fields t LEFT JOIN entries e USING (revision_id)
