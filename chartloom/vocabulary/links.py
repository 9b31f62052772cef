"""Concept relationships: the disease hierarchy and replacement chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, isnull

from chartloom.operators.graphs import chain_ends, shortest_paths
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import count_code_occurrences, condition_rows

# Values of `relationship_id`, and the `domain_id` of diagnoses.
IS_A = "Is a"
MAPS_TO = "Maps to"
REPLACED_BY = "Concept replaced by"
CONDITION_DOMAIN = "Condition"


def filter_valid_relationships(
    relationships: DataFrame, relationship_id: str
) -> DataFrame:
    """Return the valid relationships of the given type as (`source`, `target`) edges."""
    valid_edges = relationships.filter(
        (col("relationship_id") == relationship_id) & isnull("invalid_reason")
    )
    return valid_edges.selectExpr(
        "concept_id_1 AS source", "concept_id_2 AS target"
    ).dropna()


def filter_condition_concepts(concepts: DataFrame) -> DataFrame:
    """Return the concepts in the Condition domain, with `concept_code` renamed to `code`."""
    condition_concepts = concepts.filter(col("domain_id") == CONDITION_DOMAIN)
    return condition_concepts.withColumnRenamed("concept_code", "code")


def with_concept_name(df: DataFrame, concepts: DataFrame) -> DataFrame:
    """Add the minimum `concept_name` for each `concept_id`, or null if the vocabulary has none."""
    names = concepts.groupBy("concept_id").agg(
        F.min("concept_name").alias("concept_name")
    )
    return names.join(df, "concept_id", "right")


def count_occurrences_by_concept(
    concepts: DataFrame, raw_conditions: DataFrame
) -> DataFrame:
    """Count the condition rows matching any code of each `concept_id`, once per concept."""
    codes = concepts.selectExpr("concept_id", "concept_code AS code").distinct()
    code_counts = codes.join(count_code_occurrences(raw_conditions), "code")
    return code_counts.groupBy("concept_id").agg(
        F.sum("occurrences").alias("occurrences")
    )


def compute_ancestors(relationships: DataFrame) -> DataFrame:
    """Return the hierarchy's transitive closure, including self-pairs, with minimum distances."""
    return shortest_paths(filter_valid_relationships(relationships, IS_A)).selectExpr(
        "target AS ancestor_concept_id",
        "source AS descendant_concept_id",
        "hops AS min_levels",
    )


def compute_rollup_prevalence(
    raw_conditions: DataFrame, concepts: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Count occurrences and exact distinct patients per concept, including its descendants.

    Rows are pre-aggregated by person and code, then repartitioned by person before being exploded
    to their ancestors, so the exploded rows are never shuffled.
    """
    closure = compute_ancestors(relationships).withColumnRenamed(
        "descendant_concept_id", "concept_id"
    )
    ancestors_by_code = (
        filter_condition_concepts(concepts)
        .dropna(subset=["concept_id", "code"])
        .join(closure, "concept_id", "left")
        .groupBy("code")
        .agg(
            collect_set(coalesce("ancestor_concept_id", "concept_id")).alias("families")
        )
    )
    conditions = condition_rows(raw_conditions, "person_id", "code")
    person_code_counts = conditions.groupBy("person_id", "code").count()
    totals = (
        Lookup(ancestors_by_code, "code")
        .join(person_code_counts.repartition("person_id"), "inner")
        .select("person_id", "count", explode("families").alias("concept_id"))
        .groupBy("person_id", "concept_id")
        .agg(F.sum("count").alias("count"))
        .groupBy("concept_id")
        .agg(F.sum("count").alias("occurrences"), count("person_id").alias("patients"))
    )
    return with_concept_name(totals, concepts)


def resolve_final_successors(
    raw_conditions: DataFrame, concepts: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Resolve each replaced concept's final successor and count the condition rows to recode.

    If a concept has several successors, the one with the lowest id is followed.
    """
    edges = filter_valid_relationships(relationships, REPLACED_BY)
    successors = chain_ends(
        edges.groupBy("source").agg(F.min("target").alias("target"))
    ).selectExpr(
        "source AS concept_id",
        "target AS final_concept_id",
        "hops",
        "target IS NULL AS in_cycle",
    )
    occurrence_counts = count_occurrences_by_concept(concepts, raw_conditions)
    return successors.join(occurrence_counts, "concept_id", "left").fillna(
        {"occurrences": 0}
    )
