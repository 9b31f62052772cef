-- Views that the statements share. A statement pays only for those that it uses.
WITH timed_conditions AS (
    SELECT *,
        try_cast(regexp_extract(COLUMNS('^(onset|abatement|recorded)date.*'),
            '^(\d{4}-\d\d-\d\d$|\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)'
            || '(Z|[+-]\d\d:\d\d)?$', 1) AS TIMESTAMP) AS "\1_at"
    FROM raw_conditions
),
conditions AS (
    SELECT *,
        replace(subject_reference, 'urn:uuid:', '') AS person_id,
        try_cast(code_coding AS JSON) ->> '$[0].code' AS code,
        onset_at::DATE AS start_date,
        abatement_at::DATE AS end_date
    FROM timed_conditions
),
patients AS (
    SELECT *,
        id AS person_id,
        try_cast(regexp_extract(COLUMNS('^(birth|deceased)date.*'),
            '^(\d{4}-\d\d-\d\d)(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$',
            1) AS DATE) AS "\1_date",
        CASE lower(gender) WHEN 'male' THEN 8507 WHEN 'female' THEN 8532 ELSE 0 END
            AS gender_concept_id,
        try_cast(address AS JSON) -> '$[0]' AS home
    FROM raw_patients
),
latest_conditions AS (
    FROM conditions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, batch_name DESC) = 1
),
latest_patients AS (
    FROM patients
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, batch_name DESC) = 1
),
person_codes AS (
    SELECT DISTINCT person_id, code FROM conditions WHERE person_id IS NOT NULL AND code IS NOT NULL
),
dated_conditions AS (
    FROM conditions WHERE person_id IS NOT NULL AND code IS NOT NULL AND start_date IS NOT NULL
),

-- What the models are selected from.
loaded_persons AS (
    SELECT person_id, gender_concept_id, year(birth_date)::INT AS year_of_birth,
        month(birth_date)::INT AS month_of_birth, day(birth_date)::INT AS day_of_birth, birth_date,
        gender AS gender_source_value, batch_name, load_date
    FROM patients
),
loaded_occurrences AS (
    SELECT id AS condition_occurrence_id, person_id, NULL::BIGINT AS condition_concept_id,
        start_date AS condition_start_date, onset_at::TIME::VARCHAR AS condition_start_date_time,
        end_date AS condition_end_date, abatement_at::TIME::VARCHAR AS condition_end_date_time,
        32840 AS condition_type_concept_id,
        CASE code WHEN 'active' THEN 9181 WHEN 'resolved' THEN 37109701 ELSE 0 END
            AS condition_status_concept_id,
        code AS condition_source_value, load_date
    FROM conditions
),
release_fields AS (
    SELECT [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f
    FROM concept_csv
    WHERE line_no > (SELECT min(line_no) FROM concept_csv)
        AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|)){10}')
),
next_release AS (
    SELECT try_cast(f[1] AS BIGINT) AS concept_id, f[2] AS concept_name, f[3] AS domain_id,
        f[4] AS vocabulary_id, f[5] AS concept_class_id, f[6] AS standard_concept,
        f[7] AS concept_code, try_cast(f[8] AS INT) AS valid_start_date,
        try_cast(f[9] AS INT) AS valid_end_date, f[10] AS invalid_reason
    FROM release_fields
    WHERE (f[1] IS NULL OR regexp_full_match(f[1], '\d+') AND concept_id IS NOT NULL)
        AND regexp_full_match(concat(f[8], ' ', f[9]), '\d{0,8} \d{0,8}')
),
released_concepts AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract(valid_start_date::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE
            AS valid_start_date,
        try_strptime(regexp_extract(valid_end_date::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE
            AS valid_end_date)
    FROM (SELECT *, 1 AS release_no FROM concept UNION ALL SELECT *, 2 FROM next_release)
),
named_conditions AS (
    SELECT person_id, code AS snomed_code, concept_name
    FROM conditions LEFT JOIN concept ON code = concept_code
),

-- The inbox and the landing zone.
files AS (
    SELECT *, if(json_type(try_cast(bundle_json AS JSON)) = 'OBJECT', bundle_json, NULL) AS document
    FROM bundle_files
),
objects AS (
    SELECT *,
        if(json_type(try_cast(resource_json AS JSON)) = 'OBJECT', resource_json, NULL) AS document
    FROM landed_objects
),
entries AS (
    SELECT *, entry -> '$.resource' AS resource,
        if(json_type(resource, '$.resourceType') = 'VARCHAR', resource ->> '$.resourceType', NULL)
            AS declared_type,
        if(json_type(resource, '$.id') = 'VARCHAR', resource ->> '$.id', NULL) AS id,
        coalesce(declared_type IN ('Patient', 'Condition') AND id != '', false) AS eligible
    FROM (
        SELECT file_path, batch_name, modified_at, unnest(elements) AS entry,
            generate_subscripts(elements, 1)::INT - 1 AS entry_index
        FROM (SELECT *, json_extract(document, '$.entry[*]') AS elements FROM files)
    )
),
resources AS (
    SELECT *, lower(declared_type) AS resource_type,
        concat(batch_name, '/', resource_type, '/', id, '.json') AS object_path
    FROM entries WHERE eligible
),
-- DuckDB reads the first value of a repeated key, so a resource's members are put in reverse.
fields AS (
    SELECT object_path, file_path, entry_index,
        '{' || array_to_string(list_reverse([to_json(member[1]) || ':' || coalesce(member[2], 'null')
            FOR member IN list_zip(json_keys(resource), json_extract(resource, '$.*'))]), ',') || '}'
            AS doc
    FROM (
        SELECT object_path, file_path, entry_index, resource FROM resources
        UNION ALL SELECT object_path, NULL, NULL, document FROM objects WHERE document IS NOT NULL
    )
),
readable_objects AS (FROM objects JOIN fields USING (object_path) WHERE file_path IS NULL),
readable_resources AS (FROM resources JOIN fields USING (object_path, file_path, entry_index)),
landed_batches AS (SELECT batch_name FROM batch_tracking WHERE upload_gcs_complete),
loaded_batches AS (SELECT batch_name FROM batch_tracking WHERE upload_postgres_complete),
waiting_objects AS (
    FROM readable_objects
    WHERE batch_name NOT IN (FROM loaded_batches) AND resource_type IN ('patient', 'condition')
),

-- The resources of both inboxes; only visit files have a file_id. Members are reversed as above.
visit_resources AS (
    SELECT file_id, batch_name, entry_index, doc ->> '$.resourceType' AS declared_type,
        doc ->> '$.id' AS id, replace(doc ->> '$.subject.reference', 'urn:uuid:', '') AS person_id, doc
    FROM (
        SELECT *, entry -> '$.resource' AS resource,
            '{' || array_to_string(list_reverse([to_json(member[1]) || ':' || coalesce(member[2], 'null')
                FOR member IN list_zip(json_keys(resource), json_extract(resource, '$.*'))]), ',') || '}'
                AS doc
        FROM (
            SELECT file_id, batch_name, unnest(elements) AS entry,
                generate_subscripts(elements, 1) AS entry_index
            FROM (
                SELECT *, json_extract(try_cast(bundle_json AS JSON), '$.entry[*]') AS elements
                FROM (FROM visit_files UNION ALL BY NAME FROM bundle_files)
            )
        )
    )
    WHERE json_type(doc, '$.id') = 'VARCHAR' AND id != ''
),
visits AS (
    SELECT *, try_cast(regexp_extract(COLUMNS('^period_(start|end)$'),
        '^(\d{4}-\d\d-\d\d)(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$',
        1) AS DATE) AS "\1_date"
    FROM (
        SELECT *, doc ->> '$.period.start' AS period_start, doc ->> '$.period.end' AS period_end
        FROM visit_resources WHERE declared_type = 'Encounter'
    )
),

-- What an ingest of all batches leaves behind.
handled_batches AS (SELECT batch_name FROM bundle_files UNION SELECT batch_name FROM landed_objects),
failed_batches AS (
    SELECT batch_name FROM files WHERE document IS NULL EXCEPT FROM landed_batches
),
landing_batches AS (FROM handled_batches EXCEPT FROM failed_batches EXCEPT FROM landed_batches),
loading_batches AS (FROM handled_batches EXCEPT FROM failed_batches EXCEPT FROM loaded_batches),
new_objects AS (
    FROM readable_resources
    WHERE batch_name IN (FROM landing_batches)
        AND object_path NOT IN (SELECT object_path FROM landed_objects)
    QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY file_path, entry_index) = 1
),
ingested_rows AS (
    SELECT batch_name, resource_type, doc ->> '$.id' AS id, doc ->> '$.gender' AS gender,
        doc ->> '$.birthDate' AS birthdate, doc ->> '$.subject.reference' AS subject_reference,
        doc ->> '$.onsetDateTime' AS onsetdatetime, doc ->> '$.code.coding[0].code' AS code,
        doc ->> '$.meta.versionId' AS meta_versionid
    FROM (
        SELECT batch_name, resource_type, doc FROM new_objects
        UNION ALL SELECT batch_name, resource_type, doc FROM waiting_objects
    )
    WHERE batch_name IN (FROM loading_batches)
    UNION ALL BY NAME
    SELECT batch_name, 'patient' AS resource_type, id, gender, birthdate
    FROM raw_patients WHERE batch_name NOT IN (FROM loading_batches)
    UNION ALL BY NAME
    SELECT batch_name, 'condition' AS resource_type, id, subject_reference, onsetdatetime, code
    FROM conditions WHERE batch_name NOT IN (FROM loading_batches)
)
