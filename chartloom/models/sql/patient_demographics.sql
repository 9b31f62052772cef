SELECT person_id, gender_source_value, year_of_birth, 2025 - year_of_birth AS age
FROM build_person
