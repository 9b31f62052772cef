SELECT id AS condition_occurrence_id, person_id, batch_name,
    if(person_id IN (SELECT 'Patient/' || id FROM raw_patients), 'relative_reference',
        'unknown_patient') AS cause
FROM conditions
WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT id FROM raw_patients)
