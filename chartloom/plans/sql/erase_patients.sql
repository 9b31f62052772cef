WITH owned_objects AS (
    SELECT objects.batch_name, objects.resource_type, doc,
        CASE objects.resource_type
            WHEN 'patient' THEN regexp_extract(object_path, '^[^/]*/patient/(.*)\.json$', 1)
            WHEN 'condition' THEN regexp_replace(
                replace(doc ->> '$.subject.reference', 'urn:uuid:', ''), '^Patient/', '')
        END AS owner
    FROM objects LEFT JOIN readable_objects USING (object_path)
),
adults AS (
    SELECT id FROM patients WHERE birth_date < DATE '2007-07-01'
    UNION
    SELECT owner FROM owned_objects
    WHERE resource_type = 'patient' AND try_cast(regexp_extract(doc ->> '$.birthDate',
        '^(\d{4}-\d\d-\d\d)(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$',
        1) AS DATE) < DATE '2007-07-01'
),
records AS (
    SELECT 'landed_objects' AS store, batch_name, owner FROM owned_objects
    UNION ALL SELECT 'raw_patients', batch_name, id FROM raw_patients
    UNION ALL SELECT 'raw_conditions', batch_name, regexp_replace(person_id, '^Patient/', '')
    FROM conditions
)
SELECT store, batch_name, count(*) AS rows_before, count(*) - count(id) AS rows_after,
    count(DISTINCT id) AS persons_erased
FROM records LEFT JOIN adults ON owner = id
GROUP BY ALL
