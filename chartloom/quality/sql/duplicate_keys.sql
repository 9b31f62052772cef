SELECT 'build_person' AS model, person_id AS key_value, count(*) AS copies,
    count(DISTINCT build_person) AS versions
FROM build_person GROUP BY ALL HAVING count(person_id) > 1
UNION ALL
SELECT 'build_condition_occurrence', condition_occurrence_id, count(*),
    count(DISTINCT build_condition_occurrence)
FROM build_condition_occurrence GROUP BY ALL HAVING count(condition_occurrence_id) > 1
UNION ALL
SELECT 'build_concept', concept_id::VARCHAR, count(*), count(DISTINCT build_concept)
FROM build_concept GROUP BY ALL HAVING count(concept_id) > 1
