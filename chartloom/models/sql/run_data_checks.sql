WITH null_counts AS (
    SELECT 'stage_patients' AS model, count(*) - count(COLUMNS('^(id|name|gender|birth_date)$')) AS "\0"
    FROM stage_patients
    UNION ALL BY NAME SELECT 'stage_conditions' AS model, count(*) - count(id) AS id
    FROM stage_conditions
    UNION ALL BY NAME SELECT 'build_person' AS model,
        count(*) - count(COLUMNS('.*(_id|birth|date)$')) AS "\0"
    FROM build_person
    UNION ALL BY NAME SELECT 'build_condition_occurrence' AS model,
        count(*) - count(COLUMNS('.*(_id|start_date)$')) AS "\0"
    FROM build_condition_occurrence
    UNION ALL BY NAME SELECT 'build_concept' AS model, count(*) - count(concept_id) AS concept_id
    FROM build_concept
),
results AS (
    SELECT model, column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE model) INTO NAME column_name VALUE failures)
    UNION ALL SELECT 'build_person', 'person_id', 'unique', count(id)
    FROM (SELECT id FROM patients GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'build_condition_occurrence', 'condition_occurrence_id', 'unique', count(id)
    FROM (SELECT id FROM conditions GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'build_concept', 'concept_id', 'unique', count(concept_id)
    FROM (SELECT concept_id FROM concept GROUP BY concept_id HAVING count(*) > 1)
    UNION ALL SELECT 'build_person', 'gender_concept_id', 'accepted_values',
        count(DISTINCT gender_concept_id)
    FROM build_person WHERE gender_concept_id NOT IN (0, 8507, 8532)
    UNION ALL SELECT 'build_condition_occurrence', 'condition_status_concept_id', 'accepted_values',
        count(DISTINCT condition_status_concept_id)
    FROM build_condition_occurrence WHERE condition_status_concept_id NOT IN (0, 9181, 37109701)
    UNION ALL SELECT 'build_condition_occurrence', 'person_id', 'relationships', count(person_id)
    FROM conditions ANTI JOIN patients USING (person_id)
)
SELECT *, failures = 0 AS passed FROM results
