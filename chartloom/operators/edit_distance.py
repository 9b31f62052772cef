"""An exact edit-distance join that avoids all-pairs comparison within a block.

Based on Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011): if a string is split into `max_edits + 1`
segments, any string within `max_edits` contains one of them unchanged at nearly the same position.
Strings that share a skewed segment, such as a placeholder first name, are joined on their deletion
neighbourhoods instead (Bocek, Hunt and Stiller, "FastSS", 2007). This generates more join keys, but
each is shared only by nearly identical strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
)

from chartloom.operators.lookup import Lookup
from chartloom.session import get_shuffle_partitions, get_salt_bucket_count
from chartloom.sources.scratch import materialize

_SEGMENT_SKEW_THRESHOLD = 200


def find_similar_record_pairs(
    records_df: DataFrame, max_edits: int, skew_threshold: int = _SEGMENT_SKEW_THRESHOLD
) -> DataFrame:
    """Find record pairs in the same `block` whose `text` values are at most `max_edits` apart.

    Expects `id`, `block` and `text`. Returns `block`, the distance in code points as `edits`, and
    the two records' other columns as the structs `a` and `b`, where `a` has the smaller id.
    """
    other_columns = [
        name for name in records_df.columns if name not in ("id", "block", "text")
    ]
    packed_df = records_df.select(
        struct("id", *other_columns).alias("record"), "block", "text"
    )
    records_df = materialize(packed_df.dropna())
    texts_df = records_df.groupBy("block", "text").count()
    fuzzy_matches_df = find_similar_text_pairs(texts_df, max_edits, skew_threshold)
    num_salts = get_salt_bucket_count(records_df.sparkSession)
    exact_matches_df = texts_df.filter("count > 1").selectExpr(
        "block", "text", "text", "0"
    )
    # Salt the join so that pairs for a high-frequency text are generated across several tasks.
    salted_df = records_df.toDF("other", "block", "text_b").withColumn(
        "slice", pmod(F.hash("other.id"), lit(num_salts))
    )
    return (
        fuzzy_matches_df.union(exact_matches_df)
        .join(records_df.toDF("one", "block", "text_a"), ["block", "text_a"])
        .withColumn("slice", explode(sequence(lit(0), lit(num_salts - 1))))
        .join(salted_df, ["block", "text_b", "slice"])
        .filter("if(edits = 0, one.id < other.id, one.id != other.id)")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "block", "edits"
        )
    )


def find_similar_text_pairs(
    texts_df: DataFrame, max_edits: int, skew_threshold: int = _SEGMENT_SKEW_THRESHOLD
) -> DataFrame:
    """Find the pairs `text_a` and `text_b` in each block with `edits` from 1 to `max_edits`.

    Expects distinct combinations of `block` and `text`.
    """
    return (
        _generate_candidate_pairs(
            texts_df.select("block", "text"), max_edits, skew_threshold
        )
        .withColumn("edits", levenshtein("text", "other_text", max_edits))
        .filter("edits > 0")
        .selectExpr(
            "block",
            "least(text, other_text) text_a",
            "greatest(text, other_text) text_b",
            "edits",
        )
        .distinct()
    )


def _generate_candidate_pairs(
    texts_df: DataFrame, max_edits: int, skew_threshold: int
) -> DataFrame:
    """Pair texts in the same block that share a blocking key. Every true match is included."""
    segment_indices = range(max_edits + 1)
    segment_keys = [
        _segment_key(max_edits, segment_index, shorter_by=0, shift=0)
        for segment_index in segment_indices
    ]
    probe_keys = [
        _segment_key(max_edits, segment_index, shorter_by, shift)
        for shorter_by in segment_indices
        for segment_index in segment_indices
        for shift in range(-segment_index, segment_index + 1)
        if abs(shorter_by - shift) <= max_edits - segment_index
    ]
    segments_df = texts_df.withColumn("key", explode(array(*segment_keys)))
    probes_df = texts_df.withColumn("key", explode(array(*probe_keys)))

    skewed_keys = Lookup(
        segments_df.groupBy("key").count().filter(col("count") > skew_threshold), "key"
    )
    if skewed_keys.is_empty:
        return _join_on_blocking_key(probes_df, segments_df)
    skewed_texts_df = skewed_keys.join(probes_df, "left_semi").drop("key").distinct()
    deletion_keys_df = _deletion_keys(
        skewed_texts_df.repartition(get_shuffle_partitions(texts_df.sparkSession)),
        max_edits,
    )
    segment_pairs_df = _join_on_blocking_key(
        skewed_keys.join(probes_df, "left_anti"),
        skewed_keys.join(segments_df, "left_anti"),
    )
    return segment_pairs_df.union(
        _join_on_blocking_key(deletion_keys_df, deletion_keys_df)
    )


def _join_on_blocking_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
    other_df = right_df.withColumnRenamed("text", "other_text").hint("merge")
    joined_df = left_df.join(other_df, ["key", "block"]).filter("text != other_text")
    return joined_df.select("block", "text", "other_text")


def _segment_key(
    max_edits: int, segment_index: int, shorter_by: int, shift: int
) -> Column:
    """Build the join key for a shorter text's segment, read from this text offset by `shift`."""
    length = f"(length(text) - {shorter_by})"
    start, end = (
        f"int({length} * {boundary} DIV {max_edits + 1})"
        for boundary in (segment_index, segment_index + 1)
    )
    segment = f"substr(text, {start} + {shift} + 1, {end} - {start})"
    return expr(f"xxhash64(block, {length}, {segment_index}, {segment})")


def _deletion_keys(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate a join key for each variant with up to `max_edits` code points deleted.

    The last position is past the end of the string and deletes nothing.
    """
    variants_df = texts_df.selectExpr("block", "text", "text AS rest", "0 AS place")
    for _ in range(max_edits):
        variants_df = variants_df.selectExpr(
            "block", "text", "rest", "explode(sequence(place, length(rest))) AS place"
        ).withColumn("rest", expr("left(rest, place) || substr(rest, place + 2)"))
    return variants_df.selectExpr("block", "text", "xxhash64(rest) AS key")
