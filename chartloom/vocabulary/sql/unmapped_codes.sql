SELECT code, count(*) AS occurrences, count(DISTINCT person_id) AS patients,
    count(DISTINCT batch_name) AS batches,
    first(code_text ORDER BY uses DESC, code_text) AS common_text,
    (SELECT min(concept_id) FROM concept
        WHERE lower(trim(concept_code, ' ')) = lower(trim(code, ' '))) AS suggested_concept_id
FROM (SELECT *, count(code_text) OVER (PARTITION BY code, code_text) AS uses FROM conditions)
ANTI JOIN concept ON code = concept_code
WHERE code IS NOT NULL GROUP BY code
