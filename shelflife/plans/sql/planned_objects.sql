-- Every row of the plan with each object that it removes, or once with none.
-- uses: retention_plan, listed_objects
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS plan_row, * FROM retention_plan), removed AS (
    SELECT plan_row, o.*
    FROM numbered p JOIN listed_objects o ON o.bucket_name = split_part(p.location, '/', 3)
    WHERE if(p.unit_kind = 'FILE', o.uri = p.location, starts_with(o.uri, p.location || '/'))
)
FROM numbered LEFT JOIN removed USING (plan_row)
