-- Every hold with its folder, or with the folders of its table and of that table's partitions.
-- uses: located_tables
WITH named AS (
    SELECT hold_id, path AS location FROM legal_holds
    UNION SELECT hold_id, location FROM legal_holds JOIN located_tables ON full_name = lower(path)
    UNION SELECT hold_id, p.location
          FROM legal_holds JOIN located_tables ON full_name = lower(path) JOIN catalog_partitions p USING (table_id)
)
SELECT DISTINCT hold_id, rtrim(location, '/') AS place, split_part(location, '/', 3) AS bucket_name
FROM named
WHERE regexp_matches(place, '^gs://[^/]')
