SELECT raw_table, batch_name, sum(copies)::BIGINT AS rows_before,
    count(*) FILTER (copies > 1) AS repeated_ids, count(*) AS rows_after, max(copies) > 1 AS repaired
FROM (
    SELECT 'raw_patients' AS raw_table, batch_name, id, count(*) AS copies
    FROM raw_patients GROUP BY ALL
    UNION ALL SELECT 'raw_conditions', batch_name, id, count(*) FROM raw_conditions GROUP BY ALL
)
GROUP BY ALL
