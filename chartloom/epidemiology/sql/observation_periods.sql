WITH contacts AS (
    SELECT DISTINCT person_id, day
    FROM (
        SELECT person_id, unnest([start_date, end_date, recorded_at::DATE]) AS day FROM conditions
        UNION ALL SELECT person_id, unnest([start_date, end_date]) FROM visits
    )
    JOIN latest_patients USING (person_id)
    WHERE day <= DATE '2025-07-01' AND (day < birth_date OR day > deceased_date) IS NOT TRUE
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY person_id ORDER BY day) AS gap FROM contacts)
SELECT person_id, period_no::INT AS period_no, min(day) AS period_start, max(day) AS period_end,
    count(*) AS contact_days
FROM (
    SELECT *, sum(if(gap <= 548, 0, 1)) OVER (PARTITION BY person_id ORDER BY day) AS period_no
    FROM gaps
)
GROUP BY ALL
UNION ALL
SELECT person_id, 0, NULL, NULL, 0 FROM latest_patients ANTI JOIN contacts USING (person_id)
