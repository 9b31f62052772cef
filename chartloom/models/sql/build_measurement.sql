WITH winners AS (
    SELECT *, json_extract(doc, '$.component[*]') AS components,
        try_cast(regexp_extract(
            coalesce(doc ->> '$.effectiveDateTime', doc ->> '$.effectivePeriod.start'),
            '^(\d{4}-\d\d-\d\d$|\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)'
            || '(Z|[+-]\d\d:\d\d)?$', 1) AS TIMESTAMP) AS measured_at
    FROM visit_resources WHERE declared_type = 'Observation' AND file_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_name, id ORDER BY file_id, entry_index) = 1
),
parts AS (
    SELECT *, generate_subscripts(components, 1)::INT AS component_no, unnest(components) AS part
    FROM winners
    UNION ALL SELECT *, 0, doc::JSON FROM winners WHERE len(components) = 0
),
numbers AS (
    SELECT *, [if(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL)
        FOR value IN json_extract(part, ['$.valueQuantity.value',
            '$.referenceRange[0].low.value', '$.referenceRange[0].high.value'])] AS number
    FROM parts
),
tests AS (
    SELECT concept_code, min(concept_id) AS concept_id
    FROM concept WHERE domain_id = 'Measurement' AND standard_concept = 'S' GROUP BY ALL
)
SELECT batch_name, id AS observation_id, component_no, person_id,
    replace(doc ->> '$.encounter.reference', 'urn:uuid:', '') AS visit_occurrence_id,
    coalesce(concept_id, 0) AS measurement_concept_id,
    part ->> '$.code.coding[0].code' AS measurement_source_value,
    measured_at::DATE AS measurement_date, measured_at AS measurement_datetime,
    doc ->> '$.status' AS status, number[1] AS value_as_number,
    part ->> '$.valueQuantity.comparator' AS comparator,
    part ->> '$.valueQuantity.unit' AS unit_source_value,
    coalesce(part ->> '$.valueString', part ->> '$.valueCodeableConcept.coding[0].code')
        AS value_as_string,
    number[2] AS range_low, number[3] AS range_high
FROM numbers LEFT JOIN tests ON concept_code = (part ->> '$.code.coding[0].code')
