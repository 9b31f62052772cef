SELECT code, len(days) AS resolved, days[1] AS min_days,
    days[(len(days) * 50 + 99) // 100] AS p50_days, days[(len(days) * 90 + 99) // 100] AS p90_days,
    days[(len(days) * 99 + 99) // 100] AS p99_days, days[-1] AS max_days
FROM (
    SELECT code, list_sort(list((end_date - start_date)::INT)) AS days
    FROM conditions WHERE code IS NOT NULL AND end_date >= start_date GROUP BY code
)
