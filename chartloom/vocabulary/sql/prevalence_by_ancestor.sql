WITH RECURSIVE families AS (
    SELECT concept_code AS code, concept_id FROM concept
    WHERE domain_id = 'Condition' AND concept_id IS NOT NULL
    UNION
    SELECT code, concept_id_2 FROM families JOIN concept_relationship ON concept_id = concept_id_1
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL AND concept_id_2 IS NOT NULL
)
SELECT concept_id,
    (SELECT min(concept_name) FROM concept WHERE concept.concept_id = families.concept_id)
        AS concept_name,
    count(*) AS occurrences, count(DISTINCT person_id) AS patients
FROM families JOIN conditions USING (code) GROUP BY concept_id
