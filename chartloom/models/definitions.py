"""Definitions of the ten models: their inputs, materialization and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from chartloom.functions.clinical import GENDER_CONCEPTS, NO_CONCEPT, STATUS_CONCEPTS
from chartloom.models import clinical, marts, staging
from chartloom.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)


@dataclass(frozen=True, eq=False)
class Model:
    """Definition of a table in the analytics namespace.

    Attributes:
        name: The model identifier used in runs and reports.
        table: The table name used for storage and publishing.
        inputs: The source tables or upstream model tables passed to `transform`.
        key: The row identifier or main grouping column.
        input_key: The input column that maps to `key`. Models that have one can be loaded
            incrementally; the others always get a full refresh.
        dated: Whether `transform` also takes an as-of date.
        counts_codes: Whether `transform` also takes the `marts.compute_code_counts` result that
            is shared within a run.
        parsed_times: The source column of each date or timestamp, used to count parse failures.
        order: The sort order applied on read, as (sort function, column) pairs.
    """

    name: str
    table: str
    description: str
    transform: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: str
    input_key: str | None = None
    dated: bool = False
    counts_codes: bool = False
    parsed_times: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[tuple[Callable[[str], Column], str]] = ()
    checks: Sequence[Check] = ()

    def rows(
        self,
        inputs: Sequence[DataFrame],
        as_of: date | None = None,
        code_counts: DataFrame | None = None,
    ) -> DataFrame:
        if self.counts_codes:
            return self.transform(*inputs, code_counts)
        return self.transform(*inputs, as_of) if self.dated else self.transform(*inputs)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Apply the model's sort order, since stored files do not preserve row order."""
        return (
            df.orderBy(*[sort(column) for sort, column in self.order])
            if self.order
            else df
        )


STAGE_PATIENTS = Model(
    name="stage_patients",
    table="stg_patients",
    description="Patients as loaded, with plain column names and a real birth date.",
    transform=staging.staged_patients,
    inputs=["raw_patients"],
    key="id",
    input_key="id",
    parsed_times={"birth_date": "birthdate"},
    checks=[NotNull("id"), NotNull("name"), NotNull("gender"), NotNull("birth_date")],
)
STAGE_CONDITIONS = Model(
    name="stage_conditions",
    table="stg_conditions",
    description="Conditions as loaded, with wall clock times and bare patient and visit ids.",
    transform=staging.staged_conditions,
    inputs=["raw_conditions"],
    key="id",
    input_key="id",
    parsed_times={
        "onset_date_time": "onsetdatetime",
        "recorded_date": "recordeddate",
        "abatement_date_time": "abatementdatetime",
    },
    checks=[NotNull("id")],
)
PERSON = Model(
    name="build_person",
    table="omop_person",
    description="Persons of the common clinical model: gender and birth.",
    transform=clinical.persons,
    inputs=[STAGE_PATIENTS.table],
    key="person_id",
    input_key="id",
    checks=[
        NotNull("person_id"),
        Unique("person_id"),
        NotNull("gender_concept_id"),
        AcceptedValues("gender_concept_id", (NO_CONCEPT, *GENDER_CONCEPTS.values())),
        NotNull("year_of_birth"),
        NotNull("month_of_birth"),
        NotNull("day_of_birth"),
        NotNull("birth_date"),
    ],
)
CONDITION_OCCURRENCE = Model(
    name="build_condition_occurrence",
    table="omop_condition_occurrence",
    description="Condition occurrences of the common clinical model: who had what, and when.",
    transform=clinical.condition_occurrences,
    inputs=[STAGE_CONDITIONS.table],
    key="condition_occurrence_id",
    input_key="id",
    checks=[
        NotNull("condition_occurrence_id"),
        Unique("condition_occurrence_id"),
        NotNull("person_id"),
        Relationship("person_id", PERSON.table, "person_id"),
        NotNull("condition_concept_id"),
        NotNull("condition_start_date"),
        NotNull("condition_type_concept_id"),
        NotNull("condition_status_concept_id"),
        AcceptedValues(
            "condition_status_concept_id", (NO_CONCEPT, *STATUS_CONCEPTS.values())
        ),
    ],
)
CONCEPT = Model(
    name="build_concept",
    table="omop_concept",
    description="The vocabulary: every concept with its code, name and validity.",
    transform=clinical.concepts,
    inputs=["concept"],
    key="concept_id",
    input_key="concept_id",
    parsed_times={
        "valid_start_date": "valid_start_date",
        "valid_end_date": "valid_end_date",
    },
    checks=[NotNull("concept_id"), Unique("concept_id")],
)
CONDITION_SUMMARY = Model(
    name="condition_summary",
    table="mart_condition_summary",
    description="How often each condition code occurs.",
    transform=marts.code_summary,
    inputs=[CONDITION_OCCURRENCE.table, CONCEPT.table],
    key="snomed_code",
    counts_codes=True,
    order=[(desc, "count")],
)
CONDITION_PREVALENCE = Model(
    name="condition_prevalence",
    table="mart_condition_prevalence",
    description="Distinct patients and occurrences of each condition code.",
    transform=marts.code_prevalence,
    inputs=[CONDITION_OCCURRENCE.table, CONCEPT.table],
    key="snomed_code",
    counts_codes=True,
    order=[(desc, "patient_count")],
)
CONDITION_BY_GENDER = Model(
    name="condition_by_gender",
    table="mart_condition_by_gender",
    description="Occurrences of each condition code by the patient's gender.",
    transform=marts.codes_by_gender,
    inputs=[CONDITION_OCCURRENCE.table, CONCEPT.table, PERSON.table],
    key="snomed_code",
    counts_codes=True,
    order=[(asc_nulls_last, "gender"), (desc, "count")],
)
PATIENT_DEMOGRAPHICS = Model(
    name="patient_demographics",
    table="mart_patient_demographics",
    description="Every person with gender, birth year and age.",
    transform=marts.demographics,
    inputs=[PERSON.table],
    key="person_id",
    dated=True,
)
PATIENT_AGE_DISTRIBUTION = Model(
    name="patient_age_distribution",
    table="mart_patient_age_distribution",
    description="The number of persons at each age.",
    transform=marts.age_distribution,
    inputs=[PERSON.table],
    key="age",
    dated=True,
    order=[(asc_nulls_last, "age")],
)

# Each layer depends only on source tables and earlier layers.
LAYERS = (
    (STAGE_CONDITIONS, STAGE_PATIENTS, CONCEPT),
    (CONDITION_OCCURRENCE, PERSON),
    (
        CONDITION_BY_GENDER,
        CONDITION_PREVALENCE,
        CONDITION_SUMMARY,
        PATIENT_DEMOGRAPHICS,
        PATIENT_AGE_DISTRIBUTION,
    ),
)
MODELS = tuple(model for layer in LAYERS for model in layer)
MODELS_BY_TABLE = {model.table: model for model in MODELS}


def derive_model(
    model: Model, read_source: Callable[[str], DataFrame], as_of: date | None = None
) -> DataFrame:
    """Compute a model directly from the source tables, treating upstream models as views."""
    inputs = [
        (
            derive_model(MODELS_BY_TABLE[name], read_source, as_of)
            if name in MODELS_BY_TABLE
            else read_source(name)
        )
        for name in model.inputs
    ]
    return model.rows(inputs, as_of)
