"""Deduplicate, rank and filter rows by key, reducing before the shuffle to limit skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    every,
    isnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from chartloom.functions.names import quoted
from chartloom.operators.bloom import BloomFilter
from chartloom.operators.lookup import Lookup, get_broadcast_limit
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import materialize


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest `order` for each key."""
    return top_per_key(df, key_columns, order, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest `order` for each key."""
    return top_per_key(
        df, key_columns, [desc(name) for name in order], 1, "_place"
    ).drop("_place")


def last_per_key_with_aggregates(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return `last_per_key` plus aggregates over all rows of each key. Also supports streaming."""
    value_columns = [
        quoted(name)
        for name in df.columns
        if name not in key_columns and name not in aggregates
    ]
    last_row = max_by(struct(*value_columns), struct(*order)).alias("last")
    aggregated_df = df.groupBy(*key_columns).agg(
        last_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated_df.select(*key_columns, "last.*", *aggregates)


def top_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_column`.

    Up to `windowGroupLimitThreshold`, Spark applies the limit in each task before the shuffle.
    Larger limits are first applied here to salted buckets of each key.
    """
    spark = df.sparkSession

    def rank_and_limit(
        candidates_df: DataFrame, *partition_columns: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return candidates_df.withColumn(rank_column, row_number).filter(
            col(rank_column) <= limit
        )

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *key_columns,
            pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark))),
        )
    return rank_and_limit(df, *key_columns)


def rank_by_hash(
    df: DataFrame, key_columns: Sequence[str], hash_expr: Column, rank_column: str
) -> DataFrame:
    """Number each key's rows from 0 in `rank_column`, ordered by a 64-bit hash.

    Hash ranges are ranked independently and then offset, so no task sorts all rows of a key.
    """
    group_columns = [*key_columns, "_part"]
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bucket = shiftright(shiftright("_draw", 32) * num_buckets, 32)
    bucketed_df = materialize(
        df.withColumn("_draw", hash_expr).withColumn("_part", bucket)
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*key_columns).orderBy("_part")
    )
    offsets_df = (
        bucketed_df.groupBy(*group_columns)
        .count()
        .select(*group_columns, (running_count - col("count")).alias("_start"))
    )
    return (
        bucketed_df.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*group_columns).orderBy("_draw")),
        )
        .join(offsets_df, group_columns)
        .select(*df.columns, (col("_start") + col(rank_column) - 1).alias(rank_column))
    )


def filter_new_keys(df: DataFrame, key: str, stored_keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `stored_keys_df`, including duplicates and null keys.

    A Bloom filter of the stored keys identifies nearly all new rows without a shuffle. For the
    remaining rows, only the keys are compared to recover the filter's false positives. This keeps
    wide rows out of the shuffle regardless of how many are new.
    """
    # Cast to a common type, since equal values of different types hash differently.
    common_type = df.select(key).union(stored_keys_df).schema[0].dataType
    keyed_df = df.withColumn("_key", col(key).cast(common_type))
    stored_df = stored_keys_df.select(stored_keys_df[0].cast(common_type).alias("_key"))

    key_hash = xxhash64("_key").alias("_hash")
    broadcast_limit = get_broadcast_limit(df.sparkSession)
    bloom = BloomFilter(
        stored_df.select(key_hash).distinct(),
        "_hash",
        stored_df.count(),
        broadcast_limit,
    )
    probed_df = bloom.marked(keyed_df.select("*", key_hash), "_seems_stored")

    candidate_keys_df = probed_df.filter("_seems_stored").select(
        "_key", lit(True).alias("is_new")
    )
    combined_keys_df = candidate_keys_df.union(stored_df.select("_key", lit(False)))
    false_positives_df = (
        combined_keys_df.groupBy("_key")
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
    )
    flagged_df = Lookup(false_positives_df, "_key").join_sparse(
        probed_df, "left", keyed_df
    )
    is_new = ~col("_seems_stored") | col("is_new") | isnull(key)
    return flagged_df.filter(is_new).select(*map(quoted, df.columns))
