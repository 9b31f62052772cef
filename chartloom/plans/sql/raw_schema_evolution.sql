WITH RECURSIVE nodes AS (
    SELECT resource_type, batch_name, object_path, []::VARCHAR[] AS path, document::JSON AS value
    FROM waiting_objects
    UNION ALL
    SELECT resource_type, batch_name, object_path, list_append(path, unnest(json_keys(value))),
        unnest(json_extract(value, '$.*'))
    FROM nodes WHERE json_type(value) = 'OBJECT'
),
stored AS (
    SELECT 'raw_patients' AS raw_table, column_name FROM (DESCRIBE raw_patients)
    UNION ALL SELECT 'raw_conditions', column_name FROM (DESCRIBE raw_conditions)
),
found AS (
    SELECT 'raw_' || resource_type || 's' AS raw_table,
        lower(replace(array_to_string(path, '_'), '.', '_')) AS column_name,
        if(bool_or(json_type(value) = 'ARRAY'), 'json', 'scalar') AS kind,
        count(DISTINCT object_path) FILTER (json_type(value) != 'NULL') AS filled_objects,
        count(DISTINCT batch_name) AS batches
    FROM nodes WHERE json_type(value) != 'OBJECT' GROUP BY ALL
)
SELECT found.*, stored.raw_table IS NULL AS is_new
FROM found LEFT JOIN stored USING (raw_table, column_name)
WHERE column_name NOT IN ('extension', 'identifier', 'text_status', 'text_div')
