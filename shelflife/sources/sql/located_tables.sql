-- Tables and views with their full name, and their folder if it lies below the root of a bucket.
SELECT *, db_name || '.' || table_name AS full_name,
       CASE WHEN regexp_full_match(rtrim(location, '/'), '(?s)gs://[^/]+/.+') THEN rtrim(location, '/') END AS place
FROM catalog_tables
