WITH standard AS (
    SELECT concept_id FROM concept WHERE standard_concept = 'S' AND domain_id = 'Condition'
),
sources AS (
    SELECT concept_code AS code,
        coalesce(min(concept_id) FILTER (concept_id IN (FROM standard)), min(concept_id)) AS source
    FROM concept WHERE domain_id = 'Condition' GROUP BY concept_code
),
targets AS (
    SELECT concept_id_1 AS source, min(concept_id_2) AS target FROM concept_relationship
    WHERE relationship_id = 'Maps to' AND invalid_reason IS NULL AND concept_id_2 IN (FROM standard)
    GROUP BY ALL
)
SELECT id AS condition_occurrence_id, code AS condition_source_value,
    coalesce(source, 0) AS source_concept_id,
    coalesce(if(source IN (FROM standard), source, target), 0) AS condition_concept_id
FROM conditions LEFT JOIN sources USING (code) LEFT JOIN targets USING (source)
