WITH firsts AS (
    SELECT person_id, code, min(start_date) AS day, count(*) OVER (PARTITION BY code) AS starters
    FROM dated_conditions GROUP BY person_id, code
),
steps AS (
    SELECT a.code AS from_code, b.code AS to_code, count(*) AS patients,
        avg(b.day - a.day) AS mean_days, count(*) / any_value(a.starters) AS share
    FROM firsts AS a JOIN firsts AS b USING (person_id)
    WHERE b.day - a.day BETWEEN 1 AND 90 GROUP BY ALL
)
SELECT forth.*, coalesce(back.patients, 0) AS reverse_patients
FROM steps AS forth
LEFT JOIN steps AS back ON back.from_code = forth.to_code AND back.to_code = forth.from_code
WHERE forth.patients >= 2
