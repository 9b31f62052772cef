SELECT batch_name, batch_name NOT IN (FROM landed_batches) AS needs_landing,
    batch_name NOT IN (FROM loaded_batches) AS needs_loading, coalesce(n, 0) AS files,
    coalesce(bytes, 0)::BIGINT AS file_bytes, coalesce(landed, 0) AS objects, oldest_file_at
FROM (
    SELECT batch_name, count(*) AS n, sum(strlen(bundle_json)) AS bytes,
        min(modified_at) AS oldest_file_at
    FROM bundle_files GROUP BY ALL
)
FULL JOIN (SELECT batch_name, count(*) AS landed FROM landed_objects GROUP BY ALL) USING (batch_name)
WHERE batch_name NOT IN (FROM landed_batches INTERSECT FROM loaded_batches)
