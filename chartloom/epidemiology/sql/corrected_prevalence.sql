WITH mapping AS (
    SELECT DISTINCT condition_source_value AS code, condition_concept_id FROM map_condition_concepts
),
standing AS (
    SELECT regexp_replace(person_id, '^Patient/', '') AS person_id,
        coalesce(condition_concept_id, 0) AS concept_id
    FROM latest_conditions LEFT JOIN mapping USING (code)
    WHERE coalesce(try_cast(verificationstatus_coding AS JSON) ->> '$[0].code', '')
        NOT IN ('refuted', 'entered-in-error')
)
SELECT concept_id, concept_name, count(DISTINCT coalesce(master_id, person_id)) AS children,
    count(*) AS conditions
FROM standing
LEFT JOIN patient_identity_groups USING (person_id)
LEFT JOIN (SELECT concept_id, min(concept_name) AS concept_name FROM concept GROUP BY concept_id)
    USING (concept_id)
GROUP BY ALL
