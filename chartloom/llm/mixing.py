"""Weighted source mixing by Sainte-Laguë apportionment of fixed-size blocks of words.

The mix is allocated block by block, each going to the source with the highest quotient
target / (2 * allocated blocks + 1). Adding blocks never reduces a source's allocation, so
apportioning up to the end of each shard gives integer quotas that keep every shard, and every
prefix of the shards, proportional.

Each source's documents are concatenated in a seeded order and treated as a circular sequence. The
seed also picks the starting block, and the shards take consecutive blocks from there. No word is
repeated until all have been used, and documents are split only at shard boundaries.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from chartloom.llm import corpus
from chartloom.operators.lookup import Lookup
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import materialize, create_small_dataframe


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix. Sources without a weight are excluded.

    The mix has `volume` times the corpus word count, and uses no word more than `max_repeats`
    times. Blocks have `block_words` words, or fewer if a target would be under 1,000 blocks.
    """

    weights: Mapping[str | None, float]
    volume: float = 1.0
    max_repeats: int = 3
    shards: int = 16
    block_words: int = 2048


class CorpusMixer:
    """Sample documents in a seeded order, computing source sizes once for any number of configs.

    Null is a valid source and a valid id. Null or empty texts have no words and are never sampled.
    Texts are counted in full regardless of length. Duplicate rows each get their own position, and
    their relative order does not affect the output. Other columns may have any names, and empty
    input returns no rows.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._spark, self._seed = docs.sparkSession, seed
        # Sum each range of the sort key separately so that no task processes an entire source.
        sort_key = shiftrightunsigned(
            xxhash64(lit(seed), corpus.doc_id(), corpus.text()), 2
        )
        partition_id = floor(
            shiftright(sort_key, 32) * get_shuffle_partitions(self._spark) / (1 << 30)
        )
        self._rows = docs.select(
            corpus.row_struct(),
            corpus.doc_id(),
            corpus.word_count(corpus.text()).alias("size"),
            sort_key.alias("draw"),
            struct(
                col("source").cast("string").alias("source"), partition_id.alias("n")
            ).alias("part"),
        )
        partition_sizes_df = self._rows.groupBy("part").agg(
            F.sum("size").alias("part_size")
        )
        source_window = Window.partitionBy("part.source").orderBy("part.n")
        partition_offset = F.sum("part_size").over(source_window) - col("part_size")
        self._parts = materialize(
            partition_sizes_df.withColumn("part_start", partition_offset)
        )
        source_totals = self._parts.groupBy("part.source").sum("part_size").collect()
        # Word count per source, ordered by source name (code point order, null last).
        self.source_sizes: dict[str | None, int] = dict(
            sorted(source_totals, key=lambda row: (row[0] is None, row[0]))
        )

    def selection(self, config: MixConfig) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and more for each input row.

        `taken` is the number of words sampled, including repeats. `pieces` lists them by `shard` as
        spans of `n_words` starting at `first_word`, wrapping around at the end of the document.
        `copies` is `taken` rounded to whole documents.
        """
        return self._selected(config).drop("row")

    def documents(self, config: MixConfig) -> DataFrame:
        """Return the mix as whole documents, repeating each full input row `copies` times."""
        exploded_copies = explode(array_repeat(lit(0), col("copies")))
        return self._selected(config).select("row", exploded_copies).select("row.*")

    def _selected(self, config: MixConfig) -> DataFrame:
        partition_window = Window.partitionBy("part").orderBy("draw", "doc_id", "size")
        preceding_words = F.sum("size").over(
            partition_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = (
            self._rows.withColumn("before", preceding_words)
            .join(self._parts, "part")
            .withColumns(
                {
                    "start": col("part_start") + zeroifnull("before"),
                    "key": struct("part.source"),
                }
            )
        )
        plans_df = self._plans(config).withColumn("key", struct("source"))
        spans_df = (
            Lookup(plans_df, "key")
            .join(offsets_df, "inner")
            .withColumn("pieces", _pieces())
        )
        sampled_words = aggregate(
            "pieces.n_words", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        copies = zeroifnull(F.round(try_divide(sampled_words, "size"))).cast("int")
        return spans_df.select(
            *[
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words.alias("taken"),
                "source",
            ],
            *[copies.alias("copies"), "pieces", "row"],
        )

    def _plans(self, config: MixConfig) -> DataFrame:
        """Return each source's shard boundaries (`edges`) as word offsets that may wrap around."""
        sources = list(self.source_sizes)
        sizes = list(self.source_sizes.values())
        word_limits = [config.max_repeats * size for size in sizes]
        weights = [config.weights.get(source, 0) for source in sources]
        targets = allocate_capped_shares(
            Fraction(config.volume) * sum(sizes), weights, word_limits
        )

        block_size = max(
            1,
            min(
                [config.block_words, *(target // 1000 for target in targets if target)]
            ),
        )
        block_limits = [
            limit // block_size if target else 0
            for limit, target in zip(word_limits, targets)
        ]
        num_blocks = min(round(sum(targets) / block_size), sum(block_limits))
        cumulative_allocations = [
            allocate_sainte_lague(
                targets, num_blocks * shard // config.shards, block_limits
            )
            for shard in range(config.shards + 1)
        ]
        plans = []
        for source, size, target, block_counts in zip(
            sources, sizes, targets, zip(*cumulative_allocations)
        ):
            start_block = random.Random(repr((self._seed, source))).randrange(
                size // block_size or 1
            )
            plans.append(
                (
                    source,
                    size,
                    float(target),
                    [(start_block + count) * block_size for count in block_counts],
                )
            )
        schema = "source STRING, source_size BIGINT, target DOUBLE, edges ARRAY<BIGINT>"
        return create_small_dataframe(self._spark, plans, schema)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Split `total` by weight, capping each share at its limit and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(nonzero_weights.values())
    for index, weight in sorted(
        nonzero_weights.items(), key=lambda item: limits[item[0]] / item[1]
    ):
        shares[index] = min(Fraction(limits[index]), total * weight / remaining_weight)
        total = total - shares[index]
        remaining_weight = remaining_weight - weight
    return shares


def allocate_sainte_lague(
    weights: Sequence[Fraction], total: int, limits: Sequence[int]
) -> list[int]:
    """Allocate `total` units by highest quotient, capped by `limits`. Ties go to the lower index."""
    # Fewer than `total` quotients exceed this threshold, so allocate them without comparison.
    inverse_threshold = Fraction(max(0, 2 * total - len(weights))) / (sum(weights) or 1)
    allocations = [
        min(limit, math.ceil((weight * inverse_threshold - 1) / 2))
        for weight, limit in zip(weights, limits)
    ]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(weights[index]) / (2 * allocations[index] + 1), index

    heap = sorted(
        make_heap_entry(index)
        for index in range(len(weights))
        if allocations[index] < limits[index]
    )
    for _ in range(total - sum(allocations)):
        _, index = heapq.heappop(heap)
        allocations[index] += 1
        if allocations[index] < limits[index]:
            heapq.heappush(heap, make_heap_entry(index))
    return allocations


def _pieces() -> Column:
    doc_size = col("size")
    source_size = greatest("source_size", lit(1))

    def count_words_before(boundary: Column) -> Column:
        full_epochs = call_function("div", boundary, source_size)
        return full_epochs * doc_size + least(
            doc_size, greatest(boundary % source_size - col("start"), lit(0))
        )

    def build_spans(offsets: Column) -> Column:
        shards = sequence(lit(0), F.size(offsets) - 2)
        return transform(
            F.filter(shards, lambda shard: offsets[shard + 1] > offsets[shard]),
            lambda shard: struct(
                shard.alias("shard"),
                (offsets[shard] % doc_size).alias("first_word"),
                (offsets[shard + 1] - offsets[shard]).alias("n_words"),
            ),
        )

    return corpus.bind_once(transform("edges", count_words_before), build_spans)
