SELECT code AS snomed_code,
    count(DISTINCT person_id) FILTER (load_date < DATE '2025-04-01') AS patients_before,
    count(*) FILTER (load_date < DATE '2025-04-01') AS occurrences_before,
    count(DISTINCT person_id) AS patient_count, count(*) AS total_occurrences
FROM conditions GROUP BY code
