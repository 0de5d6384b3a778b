-- Every hold with each delete that touched it while it was on.
-- uses: held_places
WITH deletes AS (
    SELECT 'LOG' AS source, log_id AS record_id, unit_kind, unit, logged_at AS deleted_at
    FROM deletion_log WHERE outcome = 'DELETED'
    UNION
    SELECT 'EVENT', event_id, 'FILE', 'gs://' || bucket_name || '/' || object_name, event_time
    FROM object_events WHERE event_type = 'DELETE'
), touching AS (
    SELECT hold_id, deletes.* FROM deletes, held_places
    WHERE unit_kind IN ('FILE', 'FOLDER') AND starts_with(unit, place || '/')
       OR unit_kind = 'FOLDER' AND starts_with(place || '/', unit || '/')
    UNION
    SELECT hold_id, deletes.* FROM deletes JOIN legal_holds ON split_part(unit, '/', 1) = lower(path)
    WHERE unit_kind IN ('TABLE', 'PARTITION')
)
SELECT touching.*
FROM touching JOIN legal_holds USING (hold_id)
WHERE coalesce(deleted_at >= placed_at, true) AND coalesce(deleted_at < released_at, true)
