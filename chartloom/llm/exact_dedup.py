"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Spark's `freqItems` computes a Misra-Gries summary, merged across partitions, that includes every
digest above a frequency threshold. These candidates are counted exactly, and the id to keep for
each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side. All other
digests are too rare to cause skew and are shuffled.

Texts are duplicates if they are identical after lowercasing A-Z. The row with the highest id in
each group is kept. Null ids sort lowest, and only one of any repeated rows is kept. Null text is
treated as empty, and texts are never truncated. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sha2,
)

from chartloom.llm import corpus
from chartloom.operators.keyed import last_per_key
from chartloom.sources.scratch import materialize, materialize_with_count

# Misra-Gries summary size, which also bounds the broadcast row count. This is Spark's maximum.
DEFAULT_NUM_COUNTERS = 10_000


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    No text is shuffled. Other columns are ignored; see the module docstring for ties and nulls.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    joined = digests.join(broadcast(heavy_hitters), "text_sha256", "left")
    known_duplicates = joined.filter(_is_known_duplicate()).withColumn(
        "kept", lit(False)
    )

    rank_window = Window.partitionBy("text_sha256").orderBy(desc("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = joined.filter(~_is_known_duplicate()).select(
        "doc_id",
        F.max("doc_id").over(group_window).alias("keep_id"),
        coalesce("group_size", count("*").over(group_window)).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("kept"),
        "text_sha256",
    )
    return ranked.unionByName(known_duplicates)


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate by the rules in the module docstring, keeping all columns regardless of name."""
    _, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    hashed_docs = docs.select(corpus.row_struct(), corpus.doc_id(), _text_digest())
    candidates = hashed_docs.join(
        broadcast(heavy_hitters), "text_sha256", "left"
    ).filter(~_is_known_duplicate())
    return last_per_key(candidates, ["text_sha256"], ["doc_id"]).select("row.*")


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return row digests, and `keep_id` and `group_size` for up to `counters` heavy hitters."""
    digests, row_count = materialize_with_count(
        docs.select(corpus.doc_id(), _text_digest())
    )
    summary = digests.freqItems(["text_sha256"], 1 / counters)
    candidates = summary.select(explode(summary.columns[0]).alias("text_sha256"))
    candidate_counts = (
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return digests, materialize(
        candidate_counts.filter(col("group_size") > max(1, row_count // counters))
    )


def _text_digest() -> Column:
    return sha2(corpus.lower_ascii(corpus.text()), 256).alias("text_sha256")


def _is_known_duplicate() -> Column:
    return col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(col("keep_id"))
