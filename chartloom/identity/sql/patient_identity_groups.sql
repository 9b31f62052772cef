WITH RECURSIVE links AS (
    FROM (
        SELECT id,
            replace(unnest(try_cast(link AS JSON) ->> '$[*].other.reference'), 'urn:uuid:', '') AS other
        FROM raw_patients
    )
    WHERE other IN (SELECT id FROM raw_patients)
),
reached AS (
    SELECT id AS person_id, id FROM raw_patients
    UNION
    SELECT person_id, other
    FROM reached JOIN (FROM links UNION SELECT other, id FROM links) USING (id)
)
SELECT person_id, min(id) AS master_id, count(*) AS group_size FROM reached GROUP BY person_id
