WITH persons AS (
    SELECT person_id, gender_concept_id, birth_date,
        (1 + ('0x' || sha256('study-2025:shift:' || person_id)[:8])::BIGINT % 365)::INT AS shift
    FROM latest_patients
)
SELECT sha256('study-2025:person:' || person_id) AS person_key,
    sha256('study-2025:condition:' || id) AS condition_key,
    gender_concept_id, year(birth_date - shift)::INT AS year_of_birth,
    code AS condition_source_value,
    start_date - shift AS condition_start_date, end_date - shift AS condition_end_date
FROM persons LEFT JOIN latest_conditions USING (person_id)
