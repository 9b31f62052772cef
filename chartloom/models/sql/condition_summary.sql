SELECT snomed_code, concept_name, count(*) AS count FROM named_conditions GROUP BY ALL
ORDER BY count DESC
