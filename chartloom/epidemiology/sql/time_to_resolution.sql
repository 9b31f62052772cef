WITH kept AS (
    SELECT code, end_date, coalesce(end_date, load_date) - start_date AS days
    FROM latest_conditions WHERE code IS NOT NULL AND days >= 0
),
steps AS (
    SELECT code, days, count(*) AS n, count(end_date) AS ends,
        1 - ends / sum(count(*)) OVER (PARTITION BY code ORDER BY days DESC) AS factor
    FROM kept GROUP BY code, days
)
SELECT code, sum(n)::BIGINT AS conditions, sum(ends)::BIGINT AS resolved,
    coalesce(product(factor) FILTER (days <= 30), 1) AS open_30,
    coalesce(product(factor) FILTER (days <= 90), 1) AS open_90,
    coalesce(product(factor) FILTER (days <= 365), 1) AS open_365
FROM steps GROUP BY code
