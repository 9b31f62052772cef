WITH counted AS (
    SELECT (year(start_date) - year(birth_date)
            - (strftime(start_date, '%m%d') < strftime(birth_date, '%m%d'))::INT)::INT AS onset_age,
        code, count(DISTINCT person_id) AS patients
    FROM dated_conditions JOIN latest_patients USING (person_id)
    WHERE start_date >= birth_date GROUP BY ALL
)
SELECT onset_age,
    row_number() OVER (PARTITION BY onset_age ORDER BY patients DESC, code)::INT AS place, code,
    (SELECT min(concept_name) FROM concept WHERE concept_code = code AND domain_id = 'Condition')
        AS concept_name,
    patients
FROM counted QUALIFY place <= 10
