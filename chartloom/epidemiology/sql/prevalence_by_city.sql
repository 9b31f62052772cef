WITH residents AS (
    SELECT person_id,
        coalesce(nullif(upper(trim(home ->> '$.state', ' ')), ''), 'UNKNOWN') AS state,
        coalesce(nullif(upper(trim(home ->> '$.city', ' ')), ''), 'UNKNOWN') AS city,
        count(*) OVER (PARTITION BY state, city) AS population
    FROM latest_patients
)
SELECT state, city, code, population, if(count(*) < 11, NULL, count(*)) AS cases,
    cases / population AS rate, count(*) < 11 AS suppressed
FROM residents JOIN person_codes USING (person_id) GROUP BY state, city, code, population
