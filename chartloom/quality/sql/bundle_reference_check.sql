WITH addresses AS (
    SELECT DISTINCT file_path, entry ->> '$.fullUrl' AS url, true AS found
    FROM entries WHERE json_type(entry, '$.fullUrl') = 'VARCHAR'
),
mentions AS (
    SELECT *, resource ->> ('$.' || field || '.reference') AS url
    FROM (SELECT *, unnest(['subject', 'encounter']) AS field FROM entries)
    WHERE declared_type IS NOT NULL AND json_type(resource, '$.' || field || '.reference') = 'VARCHAR'
)
SELECT batch_name, declared_type AS resource_type, field, count(*) AS reference_count,
    count(*) FILTER (found IS NULL) AS unresolved,
    count(DISTINCT file_path) FILTER (found IS NULL) AS files_affected
FROM mentions LEFT JOIN addresses USING (file_path, url) GROUP BY ALL
