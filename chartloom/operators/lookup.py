"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from chartloom.functions.names import quoted
from chartloom.operators.bloom import PAGE_BYTES, BloomFilter
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import materialize_with_metric

# The session setting for the largest lookup table to broadcast, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.chartloom.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20

# Salt up to this many of the most frequent keys, until each fills at most this fraction of a task.
_MAX_SKEWED_KEYS = 1_000
_SKEW_TASK_FRACTION = 0.25
_FIELD_BYTES = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size for a single lookup, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


class Lookup:
    """A lookup table with one row per key, materialized and sized once.

    A small table is broadcast. Otherwise, a bounded-memory scan of the other side finds its skewed
    keys. A single salted join then spreads each skewed key across tasks in proportion to its row
    count, replicating its lookup row to each task.
    """

    def __init__(self, table: DataFrame, key: str):
        self._key = key
        row_bytes = sum(
            _estimate_bytes(col(quoted(f.name)), f.dataType) for f in table.schema
        )
        metrics = struct(F.sum(row_bytes), F.count("*"))
        self.rows, (size_bytes, self._count) = materialize_with_metric(table, metrics)
        broadcast_limit = get_broadcast_limit(table.sparkSession)
        self.is_empty = size_bytes is None
        self._is_small = self.is_empty or size_bytes <= broadcast_limit
        self._filter_bytes = max(broadcast_limit, PAGE_BYTES)

    def join(
        self,
        rows: DataFrame,
        how: str = "left",
        keys: DataFrame | None = None,
        /,
        **renames: str,
    ) -> DataFrame:
        """Join `rows` to the lookup table with a `left`, `inner`, `left_semi` or `left_anti` join.

        If the join keys are expensive to compute, pass as `keys` a DataFrame with the same key
        distribution, such as the source of `rows`. Keyword arguments rename the lookup table's
        columns for this join, including the key.
        """
        key = renames.get(self._key, self._key)
        table = self.rows.withColumnsRenamed(renames)
        if self._is_small:
            return rows.join(broadcast(table), key, how)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_salts = _salt_count(rows if keys is None else keys, key, num_partitions)

        def assign_partition(df: DataFrame, salt: Column) -> DataFrame:
            partition_id = (
                pmod(F.hash(key), lit(num_partitions)) + col("_task")
            ) % num_partitions
            return df.withColumn("_task", salt).withColumn("_task", partition_id)

        salted_df = assign_partition(
            rows, spark_partition_id() % num_salts
        ).repartitionById(num_partitions, "_task")
        replicated_df = assign_partition(
            table, explode(sequence(lit(0), num_salts - 1))
        )
        replicated_df = replicated_df.repartitionById(num_partitions, "_task").hint(
            "merge"
        )
        return salted_df.join(replicated_df, [key, "_task"], how).drop("_task")

    def join_sparse(
        self, rows: DataFrame, how: str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Like `join`, but optimized for rows that are expensive to shuffle and often unmatched.

        If the table is too large to broadcast, a Bloom filter of its keys, within the same limit,
        keeps unmatched rows out of the shuffle. `left` and `left_anti` then read `rows` twice.
        """
        # Below one bit per key, a Bloom filter is not selective enough to justify its cost.
        if self._is_small or self._count > 8 * self._filter_bytes:
            return self.join(rows, how, keys)
        bloom = BloomFilter(self.rows, self._key, self._count, self._filter_bytes)
        candidates_df, unmatched_df = bloom.split(rows)
        joined_df = self.join(candidates_df, how, rows if keys is None else keys)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _salt_count(rows: DataFrame, key: str, width: int) -> Column:
    """Return each key's salt bucket count. Keys are hashed, so null is treated like any other."""
    hashes_df = rows.select(xxhash64(key).alias("hash"))
    total_count, top_hashes = hashes_df.selectExpr(
        "count(*)", f"approx_top_k(hash, {_MAX_SKEWED_KEYS})"
    ).first()
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in top_hashes or ():
        if (
            num_salts := math.ceil(count / total_count * width / _SKEW_TASK_FRACTION)
        ) > 1:
            hashes_by_salt_count[min(width, 1 << (num_salts - 1).bit_length())].append(
                key_hash
            )
    salt_count_exprs = [
        when(xxhash64(key).isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*salt_count_exprs, lit(1))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        total_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
        return coalesce(total_bytes, base_bytes)
    if isinstance(data_type, AtomicType):
        return base_bytes
    return _estimate_bytes(to_json(value), StringType())
