SELECT code, day::DATE AS census_date, count(DISTINCT person_id) AS active_patients
FROM (
    SELECT code, person_id, start_date, unnest(generate_series(
        date_trunc('month', start_date), least(end_date, DATE '2025-07-01'), INTERVAL 1 MONTH)) AS day
    FROM dated_conditions
)
WHERE day >= start_date GROUP BY ALL
