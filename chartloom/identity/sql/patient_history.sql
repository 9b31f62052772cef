WITH daily AS (
    SELECT person_id, gender, birth_date, home ->> '$.city' AS city,
        home ->> '$.postalCode' AS postal_code, load_date AS valid_from,
        json_array(gender, birth_date, city, postal_code) AS tracked
    FROM patients
    QUALIFY row_number() OVER (PARTITION BY id, load_date ORDER BY batch_name DESC) = 1
),
changes AS (
    FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY person_id ORDER BY valid_from)
)
SELECT person_id, (row_number() OVER history)::INT AS version_no, gender, birth_date, city,
    postal_code, valid_from, lead(valid_from) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY person_id ORDER BY valid_from)
