"""Run NumPy kernels on bounded-size blocks of rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, expr

from chartloom.operators import kernels

# Pickle the kernels by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(kernels)


def map_blocks(
    df: DataFrame, kernel: Callable[[pa.Table], pa.Table], block_size: int, schema: str
) -> DataFrame:
    """Apply `kernel` to each partition's rows, in order, in blocks of `block_size` rows.

    A partition's last block includes the remainder, so it can be up to twice as large.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= 2 * block_size:
                yield from kernel(buffer.slice(0, block_size)).to_batches()
                buffer = buffer.slice(block_size)
        if buffer:
            yield from kernel(buffer).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_block_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    block_counts: tuple[int, int],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to every pair of a `left_df` block and a `right_df` block, one pair per task.

    On each side, `block` is the zero-based block index. One block of a pair may be empty.
    """
    num_left_blocks, num_right_blocks = block_counts
    num_pairs = num_left_blocks * num_right_blocks

    def replicate_by_pair(df: DataFrame, pair_ids_expr: str) -> GroupedData:
        replicated_df = df.withColumn(
            "_pair", explode(expr(pair_ids_expr).cast("array<int>"))
        )
        return replicated_df.repartitionById(num_pairs, "_pair").groupBy("_pair")

    return (
        replicate_by_pair(
            left_df,
            f"sequence(block * {num_right_blocks}, (block + 1) * {num_right_blocks} - 1)",
        )
        .cogroup(
            replicate_by_pair(
                right_df, f"sequence(block, {num_pairs - 1}, {num_right_blocks})"
            )
        )
        .applyInArrow(kernel, schema)
    )
