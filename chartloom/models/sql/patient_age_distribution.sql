SELECT age, count(*) AS patient_count FROM patient_demographics GROUP BY ALL
ORDER BY age NULLS LAST
