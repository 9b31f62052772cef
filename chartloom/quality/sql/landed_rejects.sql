SELECT object_path, batch_name, resource_type,
    if(resource_json = '', 'empty', 'malformed') AS reason, strlen(resource_json) AS text_bytes,
    (SELECT min(file_path) FROM resources WHERE resources.object_path = objects.object_path)
        AS restore_from
FROM objects WHERE document IS NULL AND resource_type IN ('patient', 'condition')
