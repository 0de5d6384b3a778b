-- Every logged request once, with its URI.
SELECT DISTINCT *, 'gs://' || bucket_name || '/' || object_name AS uri
FROM object_reads
