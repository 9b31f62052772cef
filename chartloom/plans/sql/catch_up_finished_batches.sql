WITH late_objects AS (
    SELECT DISTINCT object_path, batch_name, resource_type, id, true AS readable
    FROM resources ANTI JOIN landed_objects USING (object_path)
    WHERE batch_name IN (FROM landed_batches EXCEPT SELECT batch_name FROM files WHERE document IS NULL)
),
all_objects AS (
    SELECT object_path, batch_name, resource_type, document ->> '$.id' AS id,
        document IS NOT NULL AS readable
    FROM objects WHERE resource_type IN ('patient', 'condition')
    UNION ALL FROM late_objects
),
given_rows AS (
    SELECT batch_name, 'patient' AS resource_type, id FROM raw_patients
    UNION ALL SELECT batch_name, 'condition', id FROM raw_conditions
),
added_rows AS (
    SELECT batch_name, resource_type, id FROM all_objects
    WHERE readable AND batch_name IN (FROM loaded_batches) AND object_path NOT IN (
        SELECT concat(batch_name, '/', resource_type, '/', id, '.json') FROM given_rows)
)
SELECT batch_name, resource_type, count(object_path) AS objects,
    count(*) FILTER (object_path IS NULL) AS raw_rows, count(DISTINCT id) AS distinct_ids,
    batch_name IN (FROM loaded_batches) AS loaded
FROM (
    SELECT batch_name, resource_type, object_path FROM all_objects
    UNION ALL BY NAME FROM given_rows
    UNION ALL BY NAME FROM added_rows
)
GROUP BY batch_name, resource_type
