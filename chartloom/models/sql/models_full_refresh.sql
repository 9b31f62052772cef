SELECT 'stage_patients' AS model, count(*) AS row_count, count(DISTINCT id) AS distinct_keys
FROM stage_patients
UNION ALL SELECT 'stage_conditions', count(*), count(DISTINCT id)
FROM stage_conditions
UNION ALL SELECT 'build_person', count(*), count(DISTINCT person_id)
FROM build_person
UNION ALL SELECT 'build_condition_occurrence', count(*), count(DISTINCT condition_occurrence_id)
FROM build_condition_occurrence
UNION ALL SELECT 'build_concept', count(*), count(DISTINCT concept_id)
FROM build_concept
UNION ALL SELECT 'condition_summary', count(*), count(DISTINCT snomed_code)
FROM condition_summary
UNION ALL SELECT 'condition_prevalence', count(*), count(DISTINCT snomed_code)
FROM condition_prevalence
UNION ALL SELECT 'condition_by_gender', count(*), count(DISTINCT snomed_code)
FROM condition_by_gender
UNION ALL SELECT 'patient_demographics', count(*), count(DISTINCT person_id)
FROM patient_demographics
UNION ALL SELECT 'patient_age_distribution', count(*), count(DISTINCT age)
FROM patient_age_distribution
