"""Prevalence corrected by deduplication, record linkage and standard concept mapping.

The basic prevalence report counts every load of a condition, every patient id and every source
code separately. This report counts distinct conditions and children per standard concept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    regexp_replace,
)

from chartloom.functions.clinical import (
    NO_CONCEPT,
    REFUTED,
    RELATIVE_PREFIX,
    RETRACTED,
    extract_first_code,
)
from chartloom.identity.linkage import find_linked_groups
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import latest_conditions
from chartloom.vocabulary.links import with_concept_name
from chartloom.vocabulary.mapping import map_codes_to_standard_concepts


def count_children_per_concept(
    raw_conditions: DataFrame,
    raw_patients: DataFrame,
    concepts: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """Count distinct `children` and `conditions` per standard concept (0 for unmapped codes).

    Only the latest version of each condition is used, and it is excluded if refuted or retracted.
    Linked patient ids count as one child, and `Patient/ID` references are normalized to the id.
    """
    status = extract_first_code("verificationstatus_coding")
    valid_conditions = latest_conditions(
        raw_conditions, "person_id", "code", status=status
    ).filter(isnull("status") | ~col("status").isin(REFUTED, RETRACTED))
    person_concept_counts = (
        Lookup(map_codes_to_standard_concepts(concepts, relationships), "code")
        .join(valid_conditions)
        .groupBy(
            regexp_replace("person_id", f"^{RELATIVE_PREFIX}", "").alias("person_id"),
            coalesce("condition_concept_id", lit(NO_CONCEPT)).alias("concept_id"),
        )
        .count()
    )
    totals = (
        person_concept_counts.join(
            find_linked_groups(raw_patients), "person_id", "left"
        )
        .groupBy("concept_id")
        .agg(
            count_distinct(coalesce("master_id", "person_id")).alias("children"),
            F.sum("count").alias("conditions"),
        )
    )
    return with_concept_name(totals, concepts)
