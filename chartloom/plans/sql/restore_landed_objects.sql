SELECT batch_name, resource_type, count(*) AS objects,
    count(*) FILTER (document IS NULL AND in_inbox) AS restored,
    count(*) FILTER (document IS NULL AND NOT in_inbox) AS still_unreadable
FROM (SELECT *, object_path IN (SELECT object_path FROM resources) AS in_inbox FROM objects)
WHERE resource_type IN ('patient', 'condition')
GROUP BY ALL
