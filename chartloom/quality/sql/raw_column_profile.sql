WITH cells AS (
    SELECT 'raw_patients' AS raw_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_patients)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_name, load_date))))
    UNION ALL
    SELECT 'raw_conditions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_conditions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_name, load_date))))
)
SELECT raw_table, batch_name, column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM cells GROUP BY ALL
