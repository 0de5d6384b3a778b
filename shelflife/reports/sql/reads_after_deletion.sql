-- Failed reads of what a policy had deleted.
-- uses: logged_reads
SELECT policy_id, count(DISTINCT read_id) AS n_reads, count(DISTINCT reader_id) AS n_readers,
       count(DISTINCT unit) AS n_units, max(read_at) AS last_miss
FROM deletion_log JOIN logged_reads ON bucket_name = split_part(unit, '/', 3)
WHERE outcome = 'DELETED' AND http_status = 404 AND read_at > logged_at
  AND (unit_kind = 'FILE' AND uri = unit OR unit_kind = 'FOLDER' AND starts_with(uri, unit || '/'))
GROUP BY ALL
