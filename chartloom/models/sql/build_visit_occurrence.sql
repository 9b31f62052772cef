WITH findings AS (
    SELECT replace(resource ->> '$.encounter.reference', 'urn:uuid:', '') AS visit,
        count(DISTINCT id) AS found
    FROM entries WHERE declared_type = 'Condition' AND id != '' GROUP BY visit
)
SELECT id AS visit_occurrence_id,
    replace(resource ->> '$.subject.reference', 'urn:uuid:', '') AS person_id,
    try_cast(regexp_extract(COLUMNS('^period_(start|end)$'),
        '^(\d{4}-\d\d-\d\d)(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$',
        1) AS DATE) AS "visit_\1_date",
    resource ->> '$.type[0].text' AS visit_source_value, batch_name, coalesce(found, 0) AS conditions
FROM (
    SELECT *, resource ->> '$.period.start' AS period_start, resource ->> '$.period.end' AS period_end
    FROM entries WHERE declared_type = 'Encounter' AND id != ''
) LEFT JOIN findings ON id = visit
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY modified_at DESC, file_path DESC, entry_index DESC) = 1
