SELECT object_path, batch_name, doc ->> '$.id' AS id, doc ->> '$.resourceType' AS resourcetype,
    if(json_type(doc, '$.clinicalStatus.coding') = 'OBJECT', NULL, doc ->> '$.clinicalStatus.coding')
        AS clinicalstatus_coding,
    if(json_type(doc, '$.code.coding') = 'OBJECT', NULL, doc ->> '$.code.coding') AS code_coding,
    doc ->> '$.code.text' AS code_text, doc ->> '$.subject.reference' AS subject_reference,
    doc ->> '$.encounter.reference' AS encounter_reference,
    doc ->> '$.onsetDateTime' AS onsetdatetime, doc ->> '$.abatementDateTime' AS abatementdatetime,
    doc ->> '$.recordedDate' AS recordeddate, doc ->> '$.meta.versionId' AS meta_versionid,
    doc ->> '$.recorder.identifier.type.text' AS recorder_identifier_type_text
FROM waiting_objects WHERE resource_type = 'condition'
