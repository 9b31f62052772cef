"""Mapping of provider source codes to vocabulary concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    row_number,
    sort_array,
    trim,
    try_divide,
)

from chartloom.functions.clinical import NO_CONCEPT
from chartloom.functions.documents import JsonPath
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import count_code_occurrences, condition_rows
from chartloom.vocabulary.links import (
    MAPS_TO,
    filter_condition_concepts,
    count_occurrences_by_concept,
    filter_valid_relationships,
)


def map_codes_to_standard_concepts(
    concepts: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return one row per condition `code` with its source concept and standard concept, if any.

    A standard concept with that code is preferred. Otherwise, a single 'Maps to' relationship is
    followed. All ties are broken by the lowest concept id.
    """
    condition_concepts = filter_condition_concepts(concepts).filter(
        "concept_id IS NOT NULL"
    )
    standard_ids = condition_concepts.filter("standard_concept = 'S'").selectExpr(
        "concept_id AS standard_id"
    )
    source_concepts = (
        condition_concepts.join(standard_ids, expr("concept_id = standard_id"), "left")
        .groupBy("code")
        .agg(
            expr("min(standard_id) AS own_standard_id"),
            expr("coalesce(min(standard_id), min(concept_id)) AS source"),
        )
    )
    mappings = (
        filter_valid_relationships(relationships, MAPS_TO)
        .join(standard_ids, expr("target = standard_id"), "left_semi")
        .groupBy("source")
        .agg(F.min("target").alias("target"))
    )
    return source_concepts.join(mappings, "source", "left").selectExpr(
        "code",
        "source AS source_concept_id",
        "coalesce(own_standard_id, target) AS condition_concept_id",
    )


def map_occurrences_to_concepts(
    raw_conditions: DataFrame, concepts: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return each condition row once, with its source and standard concept ids (0 if unmapped)."""
    concept_lookup = Lookup(
        map_codes_to_standard_concepts(concepts, relationships), "code"
    )
    id_columns = ["source_concept_id", "condition_concept_id"]
    return (
        concept_lookup.join(condition_rows(raw_conditions, "id", "code"))
        .selectExpr(
            "id AS condition_occurrence_id",
            "code AS condition_source_value",
            *id_columns,
        )
        .fillna(NO_CONCEPT, id_columns)
    )


def find_unknown_codes(raw_conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return codes not in the vocabulary, with counts, most common text and a suggested concept."""
    conditions = condition_rows(
        raw_conditions, "code", "person_id", "batch_name", "code_text"
    )
    known_codes = Lookup(concepts.selectExpr("concept_code AS code").distinct(), "code")
    # Unpivot so that persons, batches and code texts are all counted in a single scan.
    value_counts = (
        known_codes.join(conditions.filter("code IS NOT NULL"), "left_anti")
        .unpivot("code", ["person_id", "batch_name", "code_text"], "field", "value")
        .dropna()
        .groupBy("code", "field", "value")
        .count()
    )
    code_stats = value_counts.groupBy("code").agg(
        expr("sum(count) FILTER (WHERE field = 'batch_name') AS occurrences"),
        expr("count_if(field = 'person_id') AS patients"),
        expr("count_if(field = 'batch_name') AS batches"),
        expr(
            "min_by(value, (-count, value)) FILTER (WHERE field = 'code_text') AS common_text"
        ),
    )
    suggestions = concepts.groupBy(lower(trim("concept_code")).alias("tidy_code")).agg(
        F.min("concept_id").alias("suggested_concept_id")
    )
    join_condition = expr("lower(trim(code)) = tidy_code")
    return code_stats.join(suggestions, join_condition, "left").drop("tidy_code")


def find_ambiguous_codes(raw_conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return codes in use that match several concept rows, with the `excess` from join fan-out."""
    match_stats = concepts.groupBy(col("concept_code").alias("code")).agg(
        count("*").alias("concept_rows"),
        array_join(sort_array(collect_set("vocabulary_id")), ",").alias("vocabularies"),
        count_distinct("concept_name").alias("names"),
    )
    return (
        match_stats.filter("concept_rows > 1")
        .join(count_code_occurrences(raw_conditions), "code")
        .withColumn("excess", expr("occurrences * (concept_rows - 1)"))
    )


def diff_releases(
    old_concepts: DataFrame, new_concepts: DataFrame, raw_conditions: DataFrame
) -> DataFrame:
    """Return the concepts that differ between two releases, with affected condition row counts."""
    all_concepts = (
        old_concepts.withColumn("is_new", lit(False))
        .unionByName(new_concepts.withColumn("is_new", lit(True)))
        .filter("concept_id IS NOT NULL")
    )
    row_presence = all_concepts.groupBy(*old_concepts.columns).agg(
        expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new")
    )
    change_type = """
        CASE WHEN NOT bool_or(in_old) THEN 'added'
             WHEN NOT bool_or(in_new) THEN 'removed'
             WHEN bool_or(in_new AND invalid_reason IS NOT NULL)
                  AND NOT bool_or(in_old AND invalid_reason IS NOT NULL) THEN 'retired'
             ELSE 'changed' END"""
    changes = row_presence.groupBy("concept_id").agg(
        expr(change_type).alias("change_type"),
        expr("min(if(in_old, concept_name, NULL)) AS old_name"),
        expr("min(if(in_new, concept_name, NULL)) AS new_name"),
        expr("every(in_old AND in_new) AS unchanged"),
    )
    return (
        changes.filter("NOT unchanged")
        .drop("unchanged")
        .join(
            count_occurrences_by_concept(all_concepts, raw_conditions),
            "concept_id",
            "left",
        )
        .fillna({"occurrences": 0})
    )


def find_code_translations(raw_conditions: DataFrame) -> DataFrame:
    """Count how often codes from different systems co-occur on the same condition."""
    # Two codings need at least two opening braces. Most rows have only one, so skip parsing them.
    candidates = raw_conditions.filter(
        "substring_index(code_coding, '{', 2) != code_coding"
    )
    codings = JsonPath.parse("code_coding").cast(
        "array<struct<system:string,code:string>>"
    )
    code_pairs = (
        condition_rows(candidates, "id", codings=array_distinct(codings))
        .selectExpr("id", "codings", "inline(codings) AS (from_system, from_code)")
        .selectExpr(
            "id", "from_system", "from_code", "inline(codings) AS (to_system, to_code)"
        )
        .filter(
            "from_system != to_system AND from_code IS NOT NULL AND to_code IS NOT NULL"
        )
    )
    group_keys = ["from_system", "from_code", "to_system"]
    pair_counts = code_pairs.groupBy(*group_keys, "to_code").agg(
        count_distinct("id").alias("conditions")
    )
    window = Window.partitionBy(*group_keys)
    return pair_counts.withColumns(
        {
            "share": try_divide("conditions", F.sum("conditions").over(window)),
            "is_best": row_number().over(window.orderBy(desc("conditions"), "to_code"))
            == 1,
        }
    )
