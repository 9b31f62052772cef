WITH held AS (SELECT *, count(*) OVER (PARTITION BY code) AS patients FROM person_codes),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both,
        a.patients AS patients_a, b.patients AS patients_b
    FROM held AS a JOIN held AS b USING (person_id)
    WHERE a.code < b.code GROUP BY ALL HAVING count(*) >= 5
)
SELECT *,
    patients_both * (SELECT count(DISTINCT person_id) FROM held) / (patients_a * patients_b) AS lift,
    patients_both / (patients_a + patients_b - patients_both) AS jaccard
FROM pairs
