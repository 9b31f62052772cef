SELECT *, occurrences * (concept_rows - 1) AS excess
FROM (
    SELECT concept_code AS code, count(*) AS concept_rows,
        coalesce(string_agg(DISTINCT vocabulary_id, ',' ORDER BY vocabulary_id), '') AS vocabularies,
        count(DISTINCT concept_name) AS names
    FROM concept GROUP BY ALL
)
JOIN (SELECT code, count(*) AS occurrences FROM conditions GROUP BY ALL) USING (code)
WHERE concept_rows > 1
