WITH versions AS (
    SELECT 'raw_patients' AS raw_table, id, batch_name, load_date, unnest(map_entries(MAP {
        'resource_type': resourcetype, 'name': name, 'telecom': telecom, 'gender': gender,
        'birth_date': birth_date::VARCHAR, 'address': address, 'contact': contact,
        'communication': communication, 'marital_status_coding': maritalstatus_coding,
        'marital_status_text': maritalstatus_text,
        'multiple_birth_boolean': multiplebirthboolean::VARCHAR,
        'multiple_birth_integer': multiplebirthinteger::VARCHAR
    }), recursive := true)
    FROM patients
    UNION ALL
    SELECT 'raw_conditions', id, batch_name, load_date, unnest(map_entries(MAP {
        'resource_type': resourcetype, 'onset_date_time': onset_at::VARCHAR,
        'recorded_date': recorded_at::VARCHAR, 'abatement_date_time': abatement_at::VARCHAR,
        'clinical_status_coding': clinicalstatus_coding,
        'verification_status_coding': verificationstatus_coding,
        'code_coding': code_coding, 'code_text': code_text, 'subject_reference': person_id,
        'encounter_reference': replace(encounter_reference, 'urn:uuid:', '')
    }), recursive := true)
    FROM conditions
),
held AS (
    FROM versions WHERE load_date < DATE '2025-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY raw_table, id, key ORDER BY load_date DESC, batch_name DESC) = 1
),
latest AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY raw_table, id, key ORDER BY load_date DESC, batch_name DESC) = 1
)
SELECT raw_table, id, key AS field, held.value AS stored_value, latest.value AS latest_value,
    latest.batch_name, latest.load_date
FROM held JOIN latest USING (raw_table, id, key)
WHERE held.value IS DISTINCT FROM latest.value
