WITH grouped AS (
    SELECT person_id, if(gender_concept_id = 0, 'unknown', lower(gender)) AS own_gender,
        2025 - year(birth_date) AS age,
        CASE WHEN age BETWEEN 0 AND 4 THEN '0-4' WHEN age BETWEEN 5 AND 9 THEN '5-9'
            WHEN age BETWEEN 10 AND 14 THEN '10-14' WHEN age > 14 THEN '15+'
            ELSE 'unknown' END AS own_band
    FROM latest_patients
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_band) AS population
    FROM (
        SELECT person_id, unnest([own_gender, own_gender, 'all', 'all']) AS gender,
            unnest([own_band, 'all', own_band, 'all']) AS age_band
        FROM grouped
    )
)
SELECT code, gender, age_band, count(*) AS cases, population, count(*) / population AS rate
FROM members JOIN person_codes USING (person_id) GROUP BY code, gender, age_band, population
