WITH RECURSIVE links AS (
    SELECT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
        AND child IS NOT NULL AND parent IS NOT NULL
),
paths AS (
    SELECT DISTINCT [unnest([child, parent])] AS path FROM links
    UNION
    SELECT list_append(path, parent) FROM paths JOIN links ON child = path[-1]
    WHERE NOT list_contains(path, parent)
)
SELECT path[-1] AS ancestor_concept_id, path[1] AS descendant_concept_id,
    min(len(path) - 1)::INT AS min_levels
FROM paths GROUP BY ALL
