WITH members AS (
    SELECT person_id, batch_name, concat(year(birth_date), '/', gender_concept_id) AS stratum,
        count(*) OVER (PARTITION BY stratum) AS stratum_size
    FROM latest_patients
),
shares AS (
    SELECT stratum, code, count(*) / any_value(stratum_size) AS share
    FROM members JOIN person_codes USING (person_id) GROUP BY ALL
),
listed AS (
    SELECT unnest((SELECT list(DISTINCT batch_name) FROM members)) AS batch_name, code
    FROM (SELECT DISTINCT code FROM shares)
),
seen AS (
    SELECT batch_name, code, count(*) AS n
    FROM members JOIN person_codes USING (person_id) GROUP BY ALL
),
predicted AS (
    SELECT batch_name, code, sum(share) AS mean FROM members JOIN shares USING (stratum) GROUP BY ALL
)
SELECT batch_name, code, coalesce(n, 0) AS observed, coalesce(mean, 0) AS expected,
    observed / mean AS ratio
FROM listed LEFT JOIN seen USING (batch_name, code) LEFT JOIN predicted USING (batch_name, code)
