"""Source table schemas. The raw table schemas evolve as providers send new fields."""

SOURCE_SCHEMAS = {
    "bundle_files": (
        "file_path STRING, batch_name STRING, modified_at TIMESTAMP_NTZ, bundle_json STRING"
    ),
    "landed_objects": (
        "object_path STRING, batch_name STRING, resource_type STRING, landed_at TIMESTAMP_NTZ, "
        "resource_json STRING"
    ),
    "batch_tracking": (
        "batch_name STRING, upload_gcs_complete BOOLEAN, upload_gcs_datetime TIMESTAMP_NTZ, "
        "upload_postgres_complete BOOLEAN, upload_postgres_datetime TIMESTAMP_NTZ"
    ),
    "raw_patients": (
        "id STRING, resourcetype STRING, name STRING, telecom STRING, gender STRING, "
        "birthdate STRING, deceaseddatetime STRING, address STRING, maritalstatus_coding STRING, "
        "maritalstatus_text STRING, multiplebirthboolean BOOLEAN, multiplebirthinteger INT, "
        "contact STRING, communication STRING, link STRING, batch_name STRING, load_date DATE"
    ),
    "raw_conditions": (
        "id STRING, resourcetype STRING, clinicalstatus_coding STRING, "
        "verificationstatus_coding STRING, category STRING, severity_coding STRING, "
        "code_coding STRING, code_text STRING, subject_reference STRING, "
        "encounter_reference STRING, onsetdatetime STRING, abatementdatetime STRING, "
        "recordeddate STRING, note STRING, batch_name STRING, load_date DATE"
    ),
    "concept": (
        "concept_id BIGINT, concept_name STRING, domain_id STRING, vocabulary_id STRING, "
        "concept_class_id STRING, standard_concept STRING, concept_code STRING, "
        "valid_start_date INT, valid_end_date INT, invalid_reason STRING"
    ),
    "concept_csv": "line_no BIGINT, line_text STRING",
    "concept_relationship": (
        "concept_id_1 BIGINT, concept_id_2 BIGINT, relationship_id STRING, valid_start_date INT, "
        "valid_end_date INT, invalid_reason STRING"
    ),
    "visit_files": (
        "file_id BIGINT, batch_name STRING, modified_at TIMESTAMP_NTZ, bundle_json STRING"
    ),
}

# Resource types to ingest, spelled as they appear in bundles.
INGESTED_RESOURCE_TYPES = ("Patient", "Condition")

# Maps each landing zone folder to its raw table, in load order.
RAW_TABLES = {"patient": "raw_patients", "condition": "raw_conditions"}

# Tables modified by ingestion, largest first.
INGEST_TABLES = ("raw_conditions", "landed_objects", "raw_patients", "batch_tracking")
