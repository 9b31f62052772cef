SELECT batch_name, declared_type AS resource_type, count(*) AS entries,
    count(DISTINCT file_path) AS files, count(DISTINCT id) FILTER (eligible) AS kept,
    count(*) FILTER (eligible) - kept AS repeated, count(*) FILTER (NOT eligible) AS skipped
FROM entries GROUP BY batch_name, declared_type
