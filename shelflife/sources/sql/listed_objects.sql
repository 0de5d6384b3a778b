-- Every listed object once, with its URI.
SELECT DISTINCT bucket_name, object_name, size_bytes, time_created, 'gs://' || bucket_name || '/' || object_name AS uri
FROM lake_objects
