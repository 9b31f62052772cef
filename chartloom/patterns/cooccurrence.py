"""Condition co-occurrence within patients: pairs, transitions and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    hypot,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from chartloom.operators.baskets import generate_item_pairs
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import collect_code_sets, condition_rows
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import materialize, materialize_with_count

_MASK_BITS = 63

# Pairs from larger code sets are less informative. A set of this size has a weight of about 0.7.
_LARGE_SET_THRESHOLD = 30

# Two codes are associated if they co-occur over this many standard deviations more than expected.
_MIN_Z_SCORE = 2


def find_code_pairs(code_sets: DataFrame, min_patients: int) -> DataFrame:
    """Find code pairs shared by at least `min_patients` persons in `collect_code_sets` output."""
    code_sets, person_count = materialize_with_count(code_sets)
    pairs, _ = _count_frequent_pairs(code_sets, min_patients)
    return pairs.selectExpr(
        "code_a",
        "code_b",
        "patients_both",
        "patients_a",
        "patients_b",
        f"double(patients_both) * {person_count} / (double(patients_a) * patients_b) AS lift",
        "patients_both / (patients_a + patients_b - patients_both) AS jaccard",
    )


def find_associations(
    materialized_sets: DataFrame, min_patients: int, least_z_score: float = _MIN_Z_SCORE
) -> DataFrame:
    """Find significantly associated (`code`, `other`) pairs, emitted in both directions.

    Sicker children have more conditions overall, which inflates the lift of every pair. Expected
    counts are therefore based on how often each code co-occurs with any other. `z_score` is the
    significance of the excess, and `rise` is the excess as a fraction of the code's co-occurrences.
    """
    pairs, code_totals = _count_frequent_pairs(materialized_sets, min_patients)
    total = code_totals.agg(F.sum("companions")).scalar()
    return (
        pairs.withColumn("expected", expr("companions_a * companions_b") / total)
        .selectExpr(
            "*", "together - expected AS excess", "excess / sqrt(expected) AS z_score"
        )
        .filter(col("z_score") > least_z_score)
        .selectExpr(
            "stack(2, code_a, code_b, excess / companions_a, code_b, code_a, excess / companions_b)"
            " AS (code, other, rise)",
            "z_score",
        )
    )


def _count_frequent_pairs(
    code_sets: DataFrame, min_patients: int
) -> tuple[DataFrame, DataFrame]:
    """Compute exact weighted and unweighted counts for each frequent pair and each code.

    A placeholder patient has nearly every code. Fewer than `min_patients` persons cannot make a
    pair frequent on their own, so the largest sets are excluded from pair generation. They are
    tracked in a per-code bitmask and added to the counts of the pairs from the remaining sets.
    """
    code_sets, largest_set_weights = _flag_largest_sets(
        code_sets, min(min_patients - 1, _MASK_BITS)
    )
    code_totals = Lookup(_code_totals(code_sets), "code")
    person_codes = code_sets.filter("bit = 0").selectExpr(
        "person_id", "weight", "explode(codes) AS code"
    )
    # Prune infrequent codes, which cannot be part of a frequent pair.
    baskets = (
        code_totals.join(person_codes, "inner")
        .filter(col("patients") >= min_patients)
        .groupBy("person_id", "weight")
        .agg(sort_array(collect_list("code")).alias("items"))
    )
    pairs = (
        generate_item_pairs(baskets.select("items", "weight"))
        .groupBy(col("item").alias("code_a"), col("follower").alias("code_b"))
        .agg(count("*").alias("patients_both"), F.sum("weight").alias("together"))
    )
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in code_totals.rows.columns}
        pairs = code_totals.join(
            pairs, "inner", code_totals.rows.withColumnsRenamed(renames), **renames
        )

    shared_mask = expr("mask_a & mask_b")
    shared_weights = [
        getbit(shared_mask, lit(position)) * weight
        for position, weight in enumerate(largest_set_weights)
    ]
    totals = {
        "patients_both": col("patients_both") + bit_count(shared_mask),
        "together": sum(shared_weights, col("together")),
    }
    return (
        pairs.withColumns(totals).filter(col("patients_both") >= min_patients),
        code_totals.rows,
    )


def _flag_largest_sets(
    code_sets: DataFrame, top_n: int
) -> tuple[DataFrame, list[float]]:
    """Add a `weight` to every set and a unique `bit` to the `top_n` largest (0 for the rest).

    Also return the weights of the largest sets, ordered by bit position.
    """
    code_sets = code_sets.withColumn(
        "weight", _LARGE_SET_THRESHOLD / hypot(size("codes"), _LARGE_SET_THRESHOLD)
    )
    by_size = code_sets.orderBy(size("codes").desc(), "person_id").select(
        "person_id", "weight"
    )
    largest = dict(by_size.take(top_n))
    bits = [
        when(col("person_id") == person_id, 1 << position)
        for position, person_id in enumerate(largest)
    ]
    bit = coalesce(*bits, lit(0)).cast("bigint")
    return code_sets.withColumn("bit", bit), list(largest.values())


def _code_totals(code_sets: DataFrame) -> DataFrame:
    """Aggregate each code's patient count, weighted co-occurrences and largest-set bitmask."""
    person_codes = code_sets.withColumn("size", size("codes")).withColumn(
        "code", explode("codes")
    )
    return person_codes.groupBy("code").agg(
        count("*").alias("patients"),
        F.sum(col("weight") * (col("size") - 1)).alias("companions"),
        bit_or("bit").alias("mask"),
    )


def count_code_transitions(
    raw_conditions: DataFrame, within_days: int, min_patients: int
) -> DataFrame:
    """Count persons per ordered code pair whose first onsets are 1 to `within_days` days apart."""
    first_onsets = (
        condition_rows(raw_conditions, "person_id", "code", "start_date")
        .dropna()
        .groupBy("person_id", "code")
        .agg(unix_date(F.min("start_date")).alias("day"))
    )
    # A history has one entry per code, so its size is bounded by the number of distinct codes.
    sorted_onsets = sort_array(collect_list(struct("day", "code")))
    histories = materialize(
        first_onsets.groupBy("person_id")
        .agg(sorted_onsets.alias("items"))
        .drop("person_id")
    )
    transitions = (
        generate_item_pairs(
            histories,
            lambda earlier, later: later["day"] - earlier["day"] <= within_days,
        )
        .selectExpr(
            "item.code from_code",
            "follower.code to_code",
            "follower.day - item.day gap",
        )
        .filter("gap > 0")
        .groupBy("from_code", "to_code")
        .agg(count("*").alias("patients"), avg("gap").alias("mean_days"))
    )
    pair_window = Window.partitionBy(sort_array(array("from_code", "to_code")))
    from_code_counts = (
        histories.selectExpr("explode(items.code) AS from_code")
        .groupBy("from_code")
        .count()
    )
    return (
        transitions.withColumn(
            "reverse_patients", F.sum("patients").over(pair_window) - col("patients")
        )
        .filter(col("patients") >= min_patients)
        .join(from_code_counts, "from_code")
        .selectExpr(
            *transitions.columns, "patients / count AS share", "reverse_patients"
        )
    )


def mine_frequent_itemsets(
    raw_conditions: DataFrame, min_patients: int, min_support: float
) -> DataFrame:
    """Mine code itemsets that meet `min_patients` and `min_support`, using parallel FP-growth."""
    code_sets = collect_code_sets(
        condition_rows(raw_conditions, "person_id", "code")
    ).select("codes")
    code_sets, person_count = materialize_with_count(code_sets)
    min_count = max(min_patients, math.ceil(Fraction(str(min_support)) * person_count))
    if person_count < min_count:
        itemsets = code_sets.selectExpr("codes AS items", "0L AS freq").limit(0)
    else:
        # FP-growth converts the support fraction back to a count; subtracting 0.5 keeps that exact.
        fp_growth = FPGrowth(
            itemsCol="codes", minSupport=(min_count - 0.5) / person_count
        )
        itemsets = (
            fp_growth.setNumPartitions(get_shuffle_partitions(code_sets.sparkSession))
            .fit(code_sets)
            .freqItemsets
        )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("codes"),
        size("items").alias("set_size"),
        col("freq").alias("patients"),
        try_divide("freq", lit(person_count)).alias("support"),
    )
