-- A least-squares line through twelve weeks of intake, summed over the next fifteen.
-- uses: listed_objects
WITH intake AS (
    SELECT bucket_name, ((time_created AT TIME ZONE 'UTC')::DATE - DATE '2025-12-22') // 7 AS week,
           sum(size_bytes) AS bytes
    FROM listed_objects
    WHERE time_created >= TIMESTAMPTZ '2025-12-22 00:00:00+00' AND week < 12
    GROUP BY ALL
), lines AS (
    SELECT bucket_name, sum(bytes)::BIGINT AS observed_bytes, regr_slope(coalesce(bytes, 0), week) AS slope,
           regr_intercept(coalesce(bytes, 0), week) AS intercept
    FROM (SELECT DISTINCT bucket_name, unnest(range(12)) AS week FROM intake) LEFT JOIN intake USING (bucket_name, week)
    GROUP BY ALL
)
SELECT *, list_sum([greatest(intercept + slope * week, 0) FOR week IN range(12, 27)]) AS forecast_bytes
FROM lines
