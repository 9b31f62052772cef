"""Staging models that standardize raw column names and types. Duplicate rows and ids are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartloom.functions.clinical import strip_uuid_prefix
from chartloom.functions.times import parse_timestamp_ntz, parse_local_date


def staged_patients(raw_patients: DataFrame, *kept: str) -> DataFrame:
    """Stage each raw patient row. Incomplete or invalid birth dates become null."""
    return raw_patients.select(
        col("resourcetype").alias("resource_type"),
        "id",
        "name",
        "telecom",
        "gender",
        parse_local_date("birthdate").alias("birth_date"),
        "address",
        col("multiplebirthboolean").alias("multiple_birth_boolean"),
        "contact",
        "communication",
        col("maritalstatus_coding").alias("marital_status_coding"),
        col("maritalstatus_text").alias("marital_status_text"),
        col("multiplebirthinteger").alias("multiple_birth_integer"),
        *kept,
    )


def staged_conditions(raw_conditions: DataFrame, *kept: str) -> DataFrame:
    """Stage each raw condition row.

    Timestamps are parsed as timezone-naive local times, and the UUID prefix is stripped from
    patient and encounter references.
    """
    return raw_conditions.select(
        col("resourcetype").alias("resource_type"),
        "id",
        parse_timestamp_ntz("onsetdatetime").alias("onset_date_time"),
        parse_timestamp_ntz("recordeddate").alias("recorded_date"),
        col("clinicalstatus_coding").alias("clinical_status_coding"),
        col("verificationstatus_coding").alias("verification_status_coding"),
        "code_coding",
        "code_text",
        strip_uuid_prefix("subject_reference").alias("subject_reference"),
        strip_uuid_prefix("encounter_reference").alias("encounter_reference"),
        parse_timestamp_ntz("abatementdatetime").alias("abatement_date_time"),
        *kept,
    )
