SELECT object_path, batch_name, doc ->> '$.id' AS id, doc ->> '$.resourceType' AS resourcetype,
    doc ->> '$.name' AS name, doc ->> '$.gender' AS gender, doc ->> '$.birthDate' AS birthdate,
    doc ->> '$.deceasedDateTime' AS deceaseddatetime, doc ->> '$.address' AS address,
    doc ->> '$.maritalStatus.coding' AS maritalstatus_coding,
    doc ->> '$.maritalStatus.text' AS maritalstatus_text,
    if(json_type(doc, '$.multipleBirthBoolean') = 'BOOLEAN', doc ->> '$.multipleBirthBoolean', NULL)
        ::BOOLEAN AS multiplebirthboolean,
    if(json_type(doc, '$.multipleBirthInteger') LIKE '%INT', doc ->> '$.multipleBirthInteger', NULL)
        ::INT AS multiplebirthinteger,
    doc ->> '$.meta.versionId' AS meta_versionid,
    doc ->> '$.managingOrganization.identifier.value' AS managingorganization_identifier_value
FROM waiting_objects WHERE resource_type = 'patient'
