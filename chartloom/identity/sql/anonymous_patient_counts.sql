WITH RECURSIVE blurred AS (
    SELECT 0 AS level, year(birth_date)::INT AS born_from, year(birth_date)::INT AS born_to,
        if(gender_concept_id = 0, 'unknown', lower(gender)) AS gender,
        coalesce(nullif(upper(trim(home ->> 'state', ' ')), ''), 'UNKNOWN') AS state,
        coalesce(nullif(upper(trim(home ->> 'city', ' ')), ''), 'UNKNOWN') AS city
    FROM latest_patients
    UNION ALL
    SELECT level + 1,
        CASE level WHEN 1 THEN born_from // 5 * 5 WHEN 4 THEN NULL ELSE born_from END,
        CASE level WHEN 1 THEN born_from // 5 * 5 + 4 WHEN 4 THEN NULL ELSE born_to END,
        if(level = 3, '*', gender), if(level = 2, '*', state), '*'
    FROM blurred WHERE level < 5
    QUALIFY count(*) OVER (PARTITION BY born_from, gender, state, city) < 11
)
SELECT *, count(*) AS patients FROM blurred GROUP BY ALL HAVING count(*) >= 11 OR level = 5
