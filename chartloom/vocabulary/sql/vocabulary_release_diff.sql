WITH differing AS (
    SELECT DISTINCT concept_id
    FROM ((FROM concept EXCEPT FROM next_release) UNION (FROM next_release EXCEPT FROM concept))
),
sides AS (
    SELECT concept_id, bool_or(release_no = 1) AS in_old, bool_or(release_no = 2) AS in_new,
        min(release_no) FILTER (invalid_reason IS NOT NULL) AS invalid_since,
        min(concept_name) FILTER (release_no = 1) AS old_name,
        min(concept_name) FILTER (release_no = 2) AS new_name
    FROM released_concepts GROUP BY ALL
),
touched AS (
    SELECT concept_id, count(*) AS n
    FROM (SELECT DISTINCT concept_id, concept_code AS code FROM released_concepts)
    JOIN conditions USING (code) GROUP BY ALL
)
SELECT concept_id,
    CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
        WHEN invalid_since = 2 THEN 'retired' ELSE 'changed' END AS change_type,
    old_name, new_name, coalesce(n, 0) AS occurrences
FROM differing JOIN sides USING (concept_id) LEFT JOIN touched USING (concept_id)
