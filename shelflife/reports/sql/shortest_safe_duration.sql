-- The shortest duration that outlasts every logged read, and what it would free beyond the present one.
-- uses: valid_policies, covered_objects, logged_reads
WITH requests AS (
    SELECT policy_id, route, read_at, o.time_created,
           route = 'AGED_FILES'
               AND (o.uri IS NULL OR max(read_at) OVER (PARTITION BY r.uri) < o.time_created) AS undated,
           [name[length(partition_col) + 2:] FOR name IN string_split(r.uri[length(target) + 2:], '/')[:-2]
            IF starts_with(name, partition_col || '=')][1] AS text,
           CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND text >= '0001'
                THEN try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE END AS part_date
    FROM valid_policies p JOIN logged_reads r ON p.bucket_name = r.bucket_name AND starts_with(r.uri, target || '/')
    LEFT JOIN listed_objects o ON o.uri = r.uri
    WHERE route IN ('PATH_DAY', 'AGED_FILES') AND http_status IN (200, 206)
), needed AS (
    SELECT policy_id, count(*) FILTER (undated) AS n_undated_reads,
           max(if(route = 'PATH_DAY', (read_at AT TIME ZONE 'UTC')::DATE - part_date,
                  ceil((epoch_us(read_at) - epoch_us(time_created)) / 86400e6)))
               FILTER (undated IS NOT TRUE)::INT AS oldest_read_days
    FROM requests
    GROUP BY policy_id
    HAVING oldest_read_days IS NOT NULL OR n_undated_reads > 0
), judged AS (
    SELECT needed.*, duration, size_bytes, p.kept_days // duration AS period_days,
           if(oldest_read_days < 1, 1, ceil(oldest_read_days / period_days))::INT AS safe_duration,
           if(p.route = 'PATH_DAY', DATE '2026-03-18' - part_date,
              ceil((epoch_us(TIMESTAMPTZ '2026-03-18 09:30:00+00') - epoch_us(time_created)) / 86400e6)) AS age_days,
           age_days > safe_duration * period_days AND age_days <= p.kept_days AS freed
    FROM needed JOIN valid_policies p USING (policy_id) LEFT JOIN covered_objects USING (policy_id)
)
SELECT policy_id, duration, oldest_read_days, safe_duration, n_undated_reads, count(*) FILTER (freed) AS n_objects,
       coalesce(sum(size_bytes) FILTER (freed), 0)::BIGINT AS n_bytes
FROM judged
GROUP BY ALL
