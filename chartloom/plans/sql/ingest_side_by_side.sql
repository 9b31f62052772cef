WITH stored AS (
    SELECT batch_name, resource_type, meta_versionid FROM ingested_rows
    UNION ALL SELECT batch_name, 'object', NULL FROM landed_objects
    UNION ALL SELECT batch_name, 'object', NULL FROM new_objects
)
SELECT batch_name, batch_name IN (FROM failed_batches) AS failed,
    batch_name IN (FROM landed_batches UNION FROM landing_batches) AS landed,
    batch_name IN (FROM loaded_batches UNION FROM loading_batches) AS loaded,
    count(*) FILTER (resource_type = 'object') AS objects,
    count(*) FILTER (resource_type = 'patient') AS patient_rows,
    count(*) FILTER (resource_type = 'condition') AS condition_rows,
    count(meta_versionid) AS versioned_rows
FROM (FROM handled_batches UNION SELECT batch_name FROM batch_tracking)
LEFT JOIN stored USING (batch_name)
GROUP BY batch_name
