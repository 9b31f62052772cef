SELECT gender, snomed_code, concept_name, count(*) AS count
FROM named_conditions LEFT JOIN patients USING (person_id) GROUP BY ALL
ORDER BY gender NULLS LAST, count DESC
