"""Recommend each patient's most likely next diagnoses.

A candidate code's score is its relative frequency across all histories, boosted by its uplift
among people who share each of the patient's codes. Uplifts are shrunk according to uncertainty.

A common code boosts a large part of the vocabulary, so the full person-by-code score matrix is too
large to materialize. Persons and candidate codes are each partitioned into blocks of bounded size.
Each task scores one person block against one code block and emits only the top k per person.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from chartloom.operators.blocks import map_block_pairs
from chartloom.operators.kernels import select_top_candidates
from chartloom.operators.keyed import top_per_key
from chartloom.operators.records import collect_code_sets, condition_rows
from chartloom.patterns.cooccurrence import find_associations
from chartloom.session import get_salt_bucket_count
from chartloom.sources.scratch import materialize_with_count, materialize_with_metric

# Minimum support for an association, and the z-score at which it gets half weight.
_MIN_PATIENTS = 3
_HALVING_Z_SCORE = 4

# Codes within a history are correlated, so uplifts are damped: by half at this history length.
_HALVING_LENGTH = 5

# Scores that are equal to this many decimal places are treated as ties.
_SCORE_DIGITS = 12

# Approximate per-task limits: history codes per person block, and uplifts per code block.
_GROUP_CODES = 1_000_000
_STRIPE_RISES = 2_000_000


def recommend_next_codes(
    raw_conditions: DataFrame, train_cutoff: date, top_k: int
) -> DataFrame:
    """Return the `top_k` new codes for each person with a history before `train_cutoff`."""
    conditions = condition_rows(raw_conditions, "person_id", "code", "start_date")
    histories, total_codes = materialize_with_metric(
        collect_code_sets(conditions.filter(col("start_date") < lit(train_cutoff))),
        zeroifnull(F.sum(size("codes"))),
    )
    model, num_code_blocks = _fit_model(histories, total_codes)
    num_person_blocks = max(
        get_salt_bucket_count(histories.sparkSession),
        math.ceil(total_codes / _GROUP_CODES),
    )
    persons = histories.withColumns(
        {
            "block": pmod(xxhash64("person_id"), lit(num_person_blocks)),
            "damping": _HALVING_LENGTH / (_HALVING_LENGTH + size("codes")),
        }
    )
    scored = map_block_pairs(
        persons,
        model,
        (num_person_blocks, num_code_blocks),
        lambda person_block, code_block: select_top_candidates(
            person_block, code_block, top_k, _SCORE_DIGITS
        ),
        "person_id STRING, code STRING, score DOUBLE",
    ).withColumn("score", F.round("score", _SCORE_DIGITS))
    top_codes = top_per_key(
        scored, ["person_id"], [desc("score"), "code"], top_k, "place"
    )
    return top_codes.select("person_id", "place", "code", "score")


def _fit_model(histories: DataFrame, total_codes: int) -> tuple[DataFrame, int]:
    """Return the model table, keyed by `block` and `code`, and the number of code blocks.

    In its own block, a code has a `slot` (its zero-based index in code order) and a `share` (its
    count divided by `total_codes`). In any block, it may also have `slots` and `rises`: the
    indices of the candidates it boosts and their uplifts.
    """
    code_frequencies, code_count = materialize_with_count(
        histories.select(explode("codes").alias("code")).groupBy("code").count()
    )
    shrunk_uplift = col("rise") / (1 + (_HALVING_Z_SCORE / col("z_score")) ** 2)
    associations = find_associations(histories, _MIN_PATIENTS, least_z_score=0)
    uplifts, uplift_count = materialize_with_count(
        associations.withColumn("rise", shrunk_uplift).drop("z_score")
    )
    num_blocks = max(1, math.ceil((code_count + uplift_count) / _STRIPE_RISES))
    candidates = code_frequencies.withColumn(
        "block", pmod(xxhash64("code"), lit(num_blocks))
    ).select(
        "block",
        "code",
        (row_number().over(Window.partitionBy("block").orderBy("code")) - 1).alias(
            "slot"
        ),
        (col("count") / total_codes).alias("share"),
    )
    block_uplifts = (
        uplifts.join(candidates.withColumnRenamed("code", "other"), "other")
        .groupBy("block", "code")
        .agg(expr("collect_list((slot, rise)) AS raised"))
        .selectExpr("block", "code", "raised.slot AS slots", "raised.rise AS rises")
    )
    return candidates.join(block_uplifts, ["block", "code"], "full"), num_blocks
