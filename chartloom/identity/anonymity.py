"""K-anonymous patient counts, in which no group is small enough to re-identify a patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, year

from chartloom.functions.clinical import gender_label
from chartloom.operators.projection import union_all
from chartloom.operators.records import home_area_columns, latest_patients
from chartloom.sources.scratch import materialize

_QUASI_IDENTIFIERS = ("born_from", "born_to", "gender", "state", "city")

# Applied in order to the groups that are still below the minimum size.
_GENERALIZATION_STEPS = (
    {"city": "'*'"},
    {
        "born_from": "born_from - born_from % 5",
        "born_to": "born_from - born_from % 5 + 4",
    },
    {"state": "'*'"},
    {"gender": "'*'"},
    {"born_from": "int(NULL)", "born_to": "int(NULL)"},
)


def build_k_anonymous_groups(raw_patients: DataFrame, min_patients: int) -> DataFrame:
    """Count each patient once, in their most specific group of at least `min_patients`.

    `level` is the number of generalization steps applied, and `*` is a wildcard. Only the fully
    generalized group, which reveals nothing about its patients, can be smaller. No count is
    suppressed, so there are no hidden values to infer from a total.
    """
    patients = latest_patients(
        raw_patients, "birth_date", "gender_concept_id", "home"
    ).select(
        year("birth_date").alias("born_from"),
        year("birth_date").alias("born_to"),
        gender_label("gender_concept_id").alias("gender"),
        *home_area_columns(),
    )
    groups = materialize(
        patients.groupBy(*_QUASI_IDENTIFIERS).agg(count("*").alias("patients"))
    )
    meets_min_size = col("patients") >= min_patients
    groups_by_level = []
    for step in _GENERALIZATION_STEPS:
        groups_by_level.append(groups.filter(meets_min_size))
        generalized = groups.filter(~meets_min_size).withColumns(
            {name: expr(step[name]) for name in step}
        )
        groups = generalized.groupBy(*_QUASI_IDENTIFIERS).agg(
            F.sum("patients").alias("patients")
        )
    groups_by_level.append(groups)
    return union_all(
        df.select(lit(level).alias("level"), "*")
        for level, df in enumerate(groups_by_level)
    )
