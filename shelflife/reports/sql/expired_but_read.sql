-- Plan rows that were read in the two weeks before the run.
-- uses: retention_plan, logged_reads
SELECT policy_id, unit, unit_kind, count(*) AS n_reads, count(DISTINCT reader_id) AS n_readers,
       max(read_at) AS last_read
FROM retention_plan JOIN logged_reads ON bucket_name = split_part(location, '/', 3)
WHERE if(unit_kind = 'FILE', uri = location, starts_with(uri, location || '/')) AND http_status IN (200, 206)
  AND read_at >= TIMESTAMPTZ '2026-03-04 09:30:00+00' AND read_at < TIMESTAMPTZ '2026-03-18 09:30:00+00'
GROUP BY ALL
