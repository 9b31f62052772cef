SELECT snomed_code, concept_name, count(DISTINCT person_id) AS patient_count,
    count(*) AS total_occurrences
FROM named_conditions GROUP BY ALL
ORDER BY patient_count DESC
