"""Condition pattern queries over the source tables in `data`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from chartloom.operators.neighbours import find_nearest_neighbours
from chartloom.operators.records import collect_code_sets, condition_rows
from chartloom.patterns import communities, cooccurrence
from chartloom.sources.snapshot import Data, read_tables


def comorbidity_pairs(
    spark: SparkSession, data: Data, min_patients: int = 5
) -> DataFrame:
    """Find pairs of conditions that co-occur in patients, with their lift and Jaccard index."""
    return cooccurrence.find_code_pairs(_read_code_sets(spark, data), min_patients)


def condition_transitions(
    spark: SparkSession, data: Data, within_days: int = 90, min_patients: int = 2
) -> DataFrame:
    """Count transitions from one new diagnosis to another within `within_days` days."""
    (conditions,) = read_tables(spark, data, "raw_conditions")
    return cooccurrence.count_code_transitions(conditions, within_days, min_patients)


def frequent_condition_sets(
    spark: SparkSession, data: Data, min_patients: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Find frequent itemsets of conditions, of any size."""
    (conditions,) = read_tables(spark, data, "raw_conditions")
    return cooccurrence.mine_frequent_itemsets(conditions, min_patients, min_support)


def comorbidity_communities(
    spark: SparkSession, data: Data, min_patients: int = 5
) -> DataFrame:
    """Group the conditions into communities that tend to affect the same patients."""
    return communities.detect_code_communities(
        _read_code_sets(spark, data), min_patients
    )


def similar_patients(
    spark: SparkSession, data: Data, min_codes: int = 5, min_jaccard: float = 0.3
) -> DataFrame:
    """Find a Jaccard nearest neighbour for each patient with at least `min_codes` codes."""
    code_sets = (
        _read_code_sets(spark, data)
        .filter(size("codes") >= min_codes)
        .toDF("id", "members")
    )
    neighbours = find_nearest_neighbours(code_sets, min_jaccard)
    return neighbours.toDF("person_id", "similar_person_id", "shared_codes", "jaccard")


def _read_code_sets(spark: SparkSession, data: Data) -> DataFrame:
    (conditions,) = read_tables(spark, data, "raw_conditions")
    return collect_code_sets(condition_rows(conditions, "person_id", "code"))
