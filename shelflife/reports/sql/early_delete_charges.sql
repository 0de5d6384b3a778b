-- The manifest objects that have not yet been stored for the minimum time of their storage class.
-- uses: delete_manifest
WITH removed AS (
    SELECT DISTINCT m.*, storage_class, time_created + to_hours(24 * days) AS paid_until
    FROM delete_manifest m JOIN lake_objects USING (bucket_name, object_name)
    JOIN (VALUES ('NEARLINE', 30), ('COLDLINE', 90), ('ARCHIVE', 365)) minimum(storage_class, days)
        USING (storage_class)
)
SELECT policy_id, storage_class, count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes,
       sum(size_bytes * epoch(paid_until - TIMESTAMPTZ '2026-03-18 09:30:00+00') / 86400) / 2 ^ 30 AS billed_gib_days,
       max(paid_until) AS free_from
FROM removed
WHERE paid_until > TIMESTAMPTZ '2026-03-18 09:30:00+00'
GROUP BY ALL
