-- Ungoverned objects per bucket and top folder.
-- uses: ungoverned_objects
SELECT bucket_name, if(contains(object_name, '/'), split_part(object_name, '/', 1), '') AS top_folder,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS n_bytes, min(time_created) AS oldest_created
FROM ungoverned_objects
GROUP BY ALL
