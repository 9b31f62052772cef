WITH counts AS (
    SELECT code, date_trunc('month', start_date)::DATE AS month_start,
        count(DISTINCT person_id) AS cases
    FROM dated_conditions WHERE start_date <= DATE '2025-07-01' GROUP BY ALL
),
candidates AS (
    SELECT *, sum(cases) OVER (PARTITION BY month_start) AS total FROM counts QUALIFY cases >= 5
),
baselines AS (
    SELECT now.code, now.month_start, now.cases, now.total / sum(past.cases) AS growth,
        sum(if(past.code = now.code, past.cases, 0)) + 0.5::DOUBLE AS baseline
    FROM candidates AS now JOIN counts AS past
        ON month(now.month_start) = month(past.month_start)
        AND year(now.month_start) - year(past.month_start) BETWEEN 1 AND 5
    GROUP BY now.code, now.month_start, now.cases, now.total
)
SELECT code, month_start, cases, baseline * growth AS expected,
    (cases - expected) / sqrt(expected * (1 + growth)) AS z_score
FROM baselines WHERE z_score >= 3
