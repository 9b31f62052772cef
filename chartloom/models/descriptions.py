"""Column descriptions for the staging and clinical tables, stored as column comments."""

COLUMN_DESCRIPTIONS = {
    "stg_patients": {
        "resource_type": "Always 'Patient'.",
        "id": "The provider's id of the patient; repeats across batches and loads.",
        "name": "JSON array of names, the one in use first.",
        "telecom": "JSON array of phone numbers and other ways to reach the family.",
        "gender": "As the provider wrote it.",
        "birth_date": "Null if the provider's text was incomplete or impossible.",
        "address": "JSON array of addresses, the current one first.",
        "multiple_birth_boolean": "Whether the child is a twin, triplet or the like.",
        "contact": "JSON array of guardians.",
        "communication": "JSON array of languages.",
        "marital_status_coding": "JSON array of codes for the marital status.",
        "marital_status_text": "The marital status in words.",
        "multiple_birth_integer": "Place in the order of a multiple birth.",
    },
    "stg_conditions": {
        "resource_type": "Always 'Condition'.",
        "id": "The provider's id of the condition; repeats across batches and loads.",
        "onset_date_time": "When it began, on the provider's wall clock.",
        "recorded_date": "When it was written down, on the provider's wall clock.",
        "clinical_status_coding": "JSON array of codes such as active or resolved.",
        "verification_status_coding": "JSON array of codes such as confirmed or refuted.",
        "code_coding": "JSON array of codes for the diagnosis, the main one first.",
        "code_text": "The diagnosis in the clinician's words.",
        "subject_reference": "The patient's id.",
        "encounter_reference": "The id of the visit.",
        "abatement_date_time": "When it ended; null while it lasts.",
    },
    "omop_person": {
        "person_id": "The staged patient's id.",
        "gender_concept_id": "8507 for male, 8532 for female, 0 for anything else.",
        "year_of_birth": "The year of birth_date.",
        "month_of_birth": "The month of birth_date, from 1.",
        "day_of_birth": "The day of the month of birth_date.",
        "birth_date": "Null if unknown.",
        "gender_source_value": "The gender as the provider wrote it.",
    },
    "omop_condition_occurrence": {
        "condition_occurrence_id": "The staged condition's id.",
        "person_id": "Who has the condition; not always a known person.",
        "condition_concept_id": "Reserved for the standard concept; always null here.",
        "condition_start_date": "The day it began.",
        "condition_start_date_time": "The time of day it began, as HH:mm:ss and any fraction.",
        "condition_end_date": "The day it ended; null while it lasts.",
        "condition_end_date_time": "The time of day it ended, as HH:mm:ss and any fraction.",
        "condition_type_concept_id": "Always 32840: taken from a health record's problem list.",
        "condition_status_concept_id": "9181 for code 'active', 37109701 for 'resolved', else 0.",
        "condition_source_value": "The first code of the diagnosis.",
    },
    "omop_concept": {
        "concept_id": "The concept's number across all vocabularies.",
        "concept_name": "Its wording.",
        "domain_id": "What it describes, such as Condition or Drug.",
        "vocabulary_id": "The code system it comes from.",
        "concept_class_id": "Its kind within that code system.",
        "standard_concept": "S for a standard concept, C for a class, else null.",
        "concept_code": "Its code, as text; another vocabulary may use the same one.",
        "valid_start_date": "The first day it holds.",
        "valid_end_date": "The last day it holds.",
        "invalid_reason": "U if replaced, D if deleted, null while valid.",
    },
}
