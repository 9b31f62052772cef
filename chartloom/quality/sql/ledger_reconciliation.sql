WITH in_files AS (SELECT DISTINCT batch_name, resource_type, id, true AS in_file FROM resources),
in_landing AS (
    SELECT DISTINCT batch_name, resource_type,
        regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS id, true AS landed
    FROM landed_objects WHERE resource_type IN ('patient', 'condition')
),
in_raw AS (
    SELECT batch_name, 'patient' AS resource_type, id, true AS loaded FROM raw_patients
    UNION SELECT batch_name, 'condition', id, true FROM raw_conditions
),
counts AS (
    SELECT batch_name, resource_type, count(in_file) AS file_ids, count(landed) AS landed_ids,
        count(loaded) AS raw_ids, count(in_file) FILTER (landed IS NULL) AS not_landed,
        count(landed) FILTER (loaded IS NULL) AS not_loaded
    FROM in_files
    FULL JOIN in_landing USING (batch_name, resource_type, id)
    FULL JOIN in_raw USING (batch_name, resource_type, id)
    GROUP BY ALL
)
SELECT *, if(batch_name IN (FROM landed_batches), not_landed, 0)
    + if(batch_name IN (FROM loaded_batches), not_loaded, 0) AS stranded
FROM counts
