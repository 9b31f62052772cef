WITH firsts AS (
    SELECT person_id, code, year(min(start_date))::INT AS onset_year
    FROM dated_conditions JOIN latest_patients USING (person_id)
    WHERE start_date BETWEEN birth_date AND DATE '2025-07-01' GROUP BY ALL
),
counted AS (
    SELECT code, onset_year, count(*) AS new_cases,
        (SELECT count(*) FROM latest_patients WHERE year(birth_date) <= f.onset_year)
            - (SELECT count(*) FROM firsts WHERE code = f.code AND onset_year < f.onset_year) AS at_risk
    FROM firsts AS f GROUP BY code, onset_year
)
SELECT *, 1000 * new_cases / at_risk AS rate_per_1000 FROM counted
