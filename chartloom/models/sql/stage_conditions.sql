SELECT resourcetype AS resource_type, id, onset_at AS onset_date_time,
    recorded_at AS recorded_date, clinicalstatus_coding AS clinical_status_coding,
    verificationstatus_coding AS verification_status_coding, code_coding, code_text,
    person_id AS subject_reference,
    replace(encounter_reference, 'urn:uuid:', '') AS encounter_reference,
    abatement_at AS abatement_date_time
FROM conditions
