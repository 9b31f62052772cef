SELECT resourcetype AS resource_type, id, name, telecom, gender, birth_date, address,
    multiplebirthboolean AS multiple_birth_boolean, contact, communication,
    maritalstatus_coding AS marital_status_coding, maritalstatus_text AS marital_status_text,
    multiplebirthinteger AS multiple_birth_integer
FROM patients
