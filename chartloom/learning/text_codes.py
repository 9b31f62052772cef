"""Predict diagnosis codes from free text.

Text seen in training gets its most frequent code. Unseen text is split into features (unigrams,
bigrams, and character n-grams for typo tolerance). Each feature votes for its most frequent code,
weighted by how specific it is to that code. The model is a lookup table with one row per feature,
so its size does not depend on the number of codes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    md5,
    size,
    trim,
    unhex,
)

from chartloom.operators.lookup import Lookup
from chartloom.operators.records import latest_conditions
from chartloom.sources.scratch import materialize

_FRAGMENT_LENGTH = 6


def predict_codes_from_text(raw_conditions: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on coded conditions loaded before `train_cutoff` and predict codes for the rest."""
    conditions = materialize(
        latest_conditions(raw_conditions, "code", wording=lower(trim("code_text")))
        .filter("wording != ''")
        .select(
            "id",
            "code",
            "wording",
            (col("load_date") < lit(train_cutoff)).alias("early"),
        )
    )
    is_train = expr("early AND code IS NOT NULL")
    train_df = materialize(
        conditions.filter(is_train).groupBy("wording", "code").count()
    )
    scoring_df = conditions.filter(~is_train)

    seen_texts = _get_most_frequent_code(train_df, "wording")
    unseen_texts = (
        scoring_df.select("wording").distinct().join(seen_texts, "wording", "left_anti")
    )
    predictions = Lookup(
        seen_texts.unionByName(_predict_by_vote(train_df, unseen_texts)), "wording"
    )
    fallback = _get_most_frequent_code(train_df).first()
    return predictions.join(scoring_df).select(
        col("id").alias("condition_occurrence_id"),
        col("code").alias("actual_code"),
        coalesce("guess", lit(fallback.guess)).alias("predicted_code"),
        coalesce("confidence", lit(fallback.confidence or 0.0)).alias("confidence"),
    )


def _get_most_frequent_code(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the code with the highest total `count` per key (`guess`) and its smoothed share."""
    code_counts = df.groupBy(*key_cols, "code").agg(F.sum("count").alias("count"))
    return code_counts.groupBy(*key_cols).agg(
        expr("min_by(code, (-count, code)) AS guess"),
        expr("max(count) / (sum(count) + 0.5D) AS confidence"),
    )


def _predict_by_vote(train_df: DataFrame, texts: DataFrame) -> DataFrame:
    model = Lookup(
        _get_most_frequent_code(
            _extract_text_features(train_df, "code", "count"), "clue"
        ),
        "clue",
    )
    # Key feature rows by a digest: copying the text into each row would be quadratic in its length.
    texts = materialize(texts.withColumn("digest", unhex(md5("wording"))))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    votes = model.join(_extract_text_features(texts, "digest"), "inner").selectExpr(
        "digest", "guess AS code", "CAST(pow(confidence, 3) AS DECIMAL(7, 6)) AS count"
    )
    return texts.join(_get_most_frequent_code(votes, "digest"), "digest").drop("digest")


def _extract_text_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    words = df.selectExpr(
        *passthrough_cols, r"regexp_extract_all(wording, r'[\p{L}\p{N}]+', 0) AS word"
    )
    with_next_word = words.withColumn("next_word", F.slice("word", 2, size("word")))
    starts_sql = f"sequence(1, greatest(1, length(word) - {_FRAGMENT_LENGTH - 1}))"
    char_ngrams_sql = f"transform({starts_sql}, start -> '~' || substr(word, start, {_FRAGMENT_LENGTH}))"
    features_sql = f"concat(array(word, word || ' ' || coalesce(next_word, '')), {char_ngrams_sql})"
    return with_next_word.selectExpr(
        *passthrough_cols, "inline(arrays_zip(word, next_word))"
    ).selectExpr(*passthrough_cols, f"explode({features_sql}) AS clue")
