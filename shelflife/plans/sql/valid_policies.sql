-- The valid policies with their fields, the bucket of a folder target, and the days that they keep.
-- uses: policy_validation
SELECT v.*, p.config_name, p.date_table, p.path, p.archival_cadence, p.partition_col,
       split_part(v.target, '/', 3) AS bucket_name, v.duration * if(p.archival_cadence = 'week', 7, 1) AS kept_days
FROM policy_validation v JOIN retention_policies p USING (policy_id)
WHERE v.status = 'OK'
