-- Every row of the plan with each hold that blocks it.
-- uses: planned_objects, held_places, holds_in_force
SELECT plan_row, hold_id
FROM planned_objects JOIN held_places USING (bucket_name) JOIN holds_in_force USING (hold_id)
WHERE starts_with(uri, place || '/')
UNION
SELECT plan_row, hold_id
FROM planned_objects JOIN holds_in_force ON split_part(unit, '/', 1) = lower(path)
WHERE unit_kind IN ('TABLE', 'PARTITION')
