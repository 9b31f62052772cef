WITH RECURSIVE successors AS (
    SELECT concept_id_1 AS concept_id, min(concept_id_2) AS successor FROM concept_relationship
    WHERE relationship_id = 'Concept replaced by' AND invalid_reason IS NULL
        AND concept_id_1 IS NOT NULL AND concept_id_2 IS NOT NULL
    GROUP BY ALL
),
-- Walking back from the ends never meets a cycle.
ends AS (
    SELECT concept_id, successor AS final_concept_id, 1 AS hops FROM successors
    WHERE successor NOT IN (SELECT concept_id FROM successors)
    UNION ALL
    SELECT successors.concept_id, final_concept_id, hops + 1
    FROM ends JOIN successors ON successor = ends.concept_id
),
touched AS (
    SELECT concept_id, count(*) AS n
    FROM (SELECT DISTINCT concept_id, concept_code AS code FROM concept)
    JOIN conditions USING (code) GROUP BY ALL
)
SELECT concept_id, final_concept_id, hops, hops IS NULL AS in_cycle, coalesce(n, 0) AS occurrences
FROM successors LEFT JOIN ends USING (concept_id) LEFT JOIN touched USING (concept_id)
