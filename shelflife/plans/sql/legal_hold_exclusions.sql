-- What each hold blocks, and what nothing else then removes.
-- uses: blocked_rows
WITH units AS (
    SELECT hold_id, count(DISTINCT (unit_kind, unit)) AS n_units
    FROM blocked_rows JOIN planned_objects USING (plan_row) GROUP BY ALL
), spared AS (
    SELECT DISTINCT hold_id, uri, size_bytes
    FROM blocked_rows JOIN planned_objects USING (plan_row)
    ANTI JOIN (FROM planned_objects ANTI JOIN blocked_rows USING (plan_row)) USING (uri)
)
SELECT hold_id, hold_id IN (SELECT hold_id FROM holds_in_force) AS in_force, coalesce(any_value(n_units), 0) AS n_units,
       count(uri) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes
FROM legal_holds LEFT JOIN units USING (hold_id) LEFT JOIN spared USING (hold_id)
GROUP BY hold_id
