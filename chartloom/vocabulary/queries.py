"""Vocabulary queries over the source tables in `data`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.sources.snapshot import Data, read_tables
from chartloom.sources.vocabulary_file import VocabularyRecords
from chartloom.sources.warehouse import stored
from chartloom.vocabulary import links, mapping

_CONDITIONS_AND_VOCABULARY = ("raw_conditions", "concept", "concept_relationship")


def map_condition_concepts(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Write each condition with its standard concept id, which the occurrence model leaves null."""
    tables = read_tables(spark, data, *_CONDITIONS_AND_VOCABULARY)
    return stored(
        mapping.map_occurrences_to_concepts(*tables),
        "mapped_condition_occurrence",
        output_dir,
    )


def unmapped_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the condition codes that are missing from the vocabulary and need review."""
    return mapping.find_unknown_codes(
        *read_tables(spark, data, "raw_conditions", "concept")
    )


def ambiguous_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Return codes that match several vocabulary rows, and how much they inflate report counts."""
    tables = read_tables(spark, data, "raw_conditions", "concept")
    return mapping.find_ambiguous_codes(*tables)


def vocabulary_release_diff(spark: SparkSession, data: Data) -> DataFrame:
    """Diff the current and next vocabulary releases, counting conditions affected per change."""
    old_concepts, csv_lines, conditions = read_tables(
        spark, data, "concept", "concept_csv", "raw_conditions"
    )
    new_concepts = VocabularyRecords.from_numbered_lines(csv_lines).accepted()
    return mapping.diff_releases(old_concepts, new_concepts, conditions)


def coding_crosswalk(spark: SparkSession, data: Data) -> DataFrame:
    """Build a crosswalk between code systems from conditions that have multiple codings."""
    return mapping.find_code_translations(*read_tables(spark, data, "raw_conditions"))


def concept_ancestors(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Write the ancestor table: the full transitive closure of the concept hierarchy."""
    closure = links.compute_ancestors(*read_tables(spark, data, "concept_relationship"))
    return stored(closure, "concept_ancestor", output_dir)


def prevalence_by_ancestor(spark: SparkSession, data: Data) -> DataFrame:
    """Count patients and occurrences per condition concept, including all its descendants."""
    return links.compute_rollup_prevalence(
        *read_tables(spark, data, *_CONDITIONS_AND_VOCABULARY)
    )


def retired_concept_successors(spark: SparkSession, data: Data) -> DataFrame:
    """Return each replaced concept's final successor and the number of conditions to recode."""
    return links.resolve_final_successors(
        *read_tables(spark, data, *_CONDITIONS_AND_VOCABULARY)
    )
