SELECT id AS condition_occurrence_id, person_id, code AS condition_source_value,
    start_date AS condition_start_date, end_date AS condition_end_date, batch_name, load_date
FROM latest_conditions
WHERE (try_cast(verificationstatus_coding AS JSON) ->> '$[0].code') IS DISTINCT FROM 'entered-in-error'
