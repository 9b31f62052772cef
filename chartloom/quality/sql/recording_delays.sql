WITH delays AS (
    SELECT batch_name, (recorded_at::DATE - start_date)::INT AS delay FROM conditions
    QUALIFY row_number() OVER (PARTITION BY id, batch_name ORDER BY load_date DESC) = 1
)
SELECT batch_name, len(days) AS conditions, days[1] AS min_days,
    days[(len(days) * 50 + 99) // 100] AS p50_days, days[(len(days) * 90 + 99) // 100] AS p90_days,
    days[(len(days) * 99 + 99) // 100] AS p99_days, days[-1] AS max_days
FROM (SELECT batch_name, list_sort(list(delay)) AS days FROM delays WHERE delay IS NOT NULL GROUP BY 1)
