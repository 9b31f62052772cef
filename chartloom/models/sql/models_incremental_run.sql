WITH kept_patients AS (
    SELECT *, load_date < DATE '2025-04-01' AS early FROM patients
    QUALIFY early = max(early) OVER (PARTITION BY id)
),
kept_conditions AS (
    SELECT *, load_date < DATE '2025-04-01' AS early FROM conditions
    QUALIFY early = max(early) OVER (PARTITION BY id)
),
kept_concepts AS (
    SELECT *, release_no = 1 AS early FROM released_concepts
    QUALIFY concept_id IS NULL OR early = max(early) OVER (PARTITION BY concept_id)
),
p AS (SELECT *, unnest(if(early, [1, 2], [2])) AS run FROM kept_patients),
c AS (SELECT *, unnest(if(early, [1, 2], [2])) AS run FROM kept_conditions),
v AS (SELECT *, concept_code AS code, unnest(if(early, [1, 2], [2])) AS run FROM kept_concepts),
paired AS (
    SELECT DISTINCT run, gender, code, concept_name
    FROM c LEFT JOIN v USING (run, code) LEFT JOIN p USING (run, person_id)
),
stored AS (
    SELECT unnest(['stage_patients', 'build_person', 'patient_demographics']) AS model, run FROM p
    UNION ALL SELECT unnest(['stage_conditions', 'build_condition_occurrence']), run FROM c
    UNION ALL SELECT 'build_concept', run FROM v
    UNION ALL SELECT 'condition_by_gender', run FROM paired
    UNION ALL SELECT unnest(['condition_summary', 'condition_prevalence']), run
        FROM (SELECT DISTINCT run, code, concept_name FROM paired)
    UNION ALL SELECT 'patient_age_distribution', run
        FROM (SELECT DISTINCT run, year(birth_date) FROM p)
)
SELECT model, count(*) FILTER (run = 1) AS rows_before, count(*) FILTER (run = 2) AS rows_after
FROM stored GROUP BY model
