-- Objects whose directory or time their policy cannot read.
-- uses: covered_objects
SELECT policy_id,
       CASE WHEN route = 'AGED_FILES' THEN 'NO_TIME' WHEN folder IS NULL THEN 'NO_PARTITION'
            ELSE 'BAD_VALUE' END AS reason,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes, min(uri) AS first_uri
FROM covered_objects
WHERE if(route = 'AGED_FILES', time_created IS NULL, week_id IS NULL AND part_date IS NULL)
GROUP BY ALL
