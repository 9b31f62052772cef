"""Best-fit packing of documents into training sequences, with source and duplicate constraints.

Chunks are packed in descending order of length. Open sequences (bins) are sorted by remaining
capacity, and each tracks its duplicate clusters and sources in bitmaps. The search starts at the
first bin with enough capacity and scans forward until a bin's bitmaps allow the chunk. Chunks are
hash-partitioned into representative groups of bounded size, which are packed independently.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    xxhash64,
)

from chartloom.llm import corpus
from chartloom.sources.scratch import materialize_with_metric

_CHUNK_SORT_COLUMNS = ("doc_id", "source", "cluster", "copy", "first_token")
_COPIES_PER_BATCH = 1 << 12


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    per_source: int = 8,
    tokens: Column | None = None,
    cluster: Column | None = None,
    group_pieces: int = 8192,
) -> DataFrame:
    """Pack every document's tokens into sequences of at most `capacity` tokens.

    A sequence holds at most `per_source` chunks per source and one chunk per duplicate cluster.
    `tokens` is the document length and defaults to the word count. `cluster` is the duplicate
    cluster key (null for no cluster) and defaults to a hash of the lowercased text.

    Returns one row per chunk: `doc_id`, `source`, `copy`, `first_token`, `n_tokens`, `sequence_id`
    and the `offset` within the sequence. Only documents longer than `capacity` are split, into
    full-size chunks and a remainder. Duplicate rows are all packed and distinguished by `copy`.
    Ties are broken by lowest ID and oldest bin, so the output is deterministic.

    A null or empty text yields one zero-token chunk with no sequence. Null sources and IDs are
    treated as ordinary values. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("a sequence must have room for a token and a piece")
    tokens = corpus.word_count(corpus.text()) if tokens is None else tokens
    cluster = xxhash64(lower(corpus.text())) if cluster is None else cluster
    lengths_df = docs.groupBy(
        corpus.doc_id(),
        col("source").cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
        greatest(tokens.cast("bigint"), lit(0)).alias("length"),
    ).count()
    lengths_df, n_chunks = materialize_with_metric(
        lengths_df, F.sum(col("count") * ceil(col("length") / capacity))
    )
    chunks_df = _split_into_chunks(lengths_df, capacity)

    group_id = pmod(
        xxhash64(*_CHUNK_SORT_COLUMNS), lit(math.ceil((n_chunks or 1) / group_pieces))
    )
    bucketed_df = chunks_df.filter("n_tokens > 0").withColumn("group", group_id)
    packed_df = bucketed_df.groupBy("group").applyInArrow(
        lambda chunks: _pack_group(chunks, capacity, per_source),
        f"{bucketed_df.schema.toNullable().toDDL()}, sequence_id BIGINT, offset BIGINT",
    )
    return packed_df.unionByName(
        chunks_df.filter("n_tokens = 0"), allowMissingColumns=True
    ).select(
        "doc_id", "source", "copy", "first_token", "n_tokens", "sequence_id", "offset"
    )


@dataclass
class _Bin:
    """An open sequence. `sources[n]` is a bitmap of the sources with more than n chunks in it."""

    sources: list[int]
    clusters: int = 0

    def admits(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.sources[-1] & source_bit or self.clusters & cluster_bit)

    def add(self, source_bit: int, cluster_bit: int) -> None:
        source_count = sum(1 for bitmap in self.sources if bitmap & source_bit)
        self.sources[source_count] |= source_bit
        self.clusters |= cluster_bit


def pack_best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int, per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin ID, offset) for each (size, source bit, cluster bit) chunk, in input order."""
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, *bits in chunks:
        for i in range(bisect.bisect_left(open_bins, (size, 0)), len(open_bins)):
            if bins[open_bins[i][1]].admits(*bits):
                remaining, bin_id = open_bins.pop(i)
                break
        else:
            remaining, bin_id = capacity, len(bins)
            bins.append(_Bin([0] * per_source))
        bins[bin_id].add(*bits)
        if remaining > size:
            bisect.insort(open_bins, (remaining - size, bin_id))
        yield bin_id, capacity - remaining


def _split_into_chunks(lengths_df: DataFrame, capacity: int) -> DataFrame:
    def explode_range(start: Column, stop: Column, step: int) -> Column:
        return explode(sequence(start, greatest(start, stop - 1), lit(step)))

    zero = lit(0).cast("bigint")
    count = col("count")
    batch_start = col("run")
    return (
        lengths_df.withColumn("run", explode_range(zero, count, _COPIES_PER_BATCH))
        .withColumn(
            "copy",
            explode_range(
                batch_start, least(count, batch_start + _COPIES_PER_BATCH), 1
            ),
        )
        .withColumn("first_token", explode_range(zero, col("length"), capacity))
        .withColumn(
            "n_tokens", least(col("length") - col("first_token"), lit(capacity))
        )
        .select(*_CHUNK_SORT_COLUMNS, "n_tokens")
    )


def _pack_group(chunks: pa.Table, capacity: int, per_source: int) -> pa.Table:
    chunks = chunks.sort_by(
        [
            ("n_tokens", "descending"),
            *[(key, "ascending") for key in _CHUNK_SORT_COLUMNS],
        ]
    )
    source_bits = _bits(chunks["source"], "encode", harmless=per_source)
    cluster_bits = _bits(chunks["cluster"], "mask", harmless=1)
    items = zip(chunks["n_tokens"].to_numpy().tolist(), source_bits, cluster_bits)
    bin_ids, offsets = np.array(list(pack_best_fit(items, capacity, per_source))).T
    sequence_ids = pa.array(chunks["group"].to_numpy() << 32 | bin_ids)
    return chunks.append_column("sequence_id", sequence_ids).append_column(
        "offset", [offsets]
    )


def _bits(values: pa.ChunkedArray, null_encoding: str, harmless: int) -> list[int]:
    """Map each value that occurs more than `harmless` times to a unique bit, and the rest to 0."""
    codes = (
        values.combine_chunks()
        .dictionary_encode(null_encoding)
        .indices.fill_null(-1)
        .to_numpy()
    )
    counts = np.bincount(codes[codes >= 0])
    code_to_bit = {
        code: 1 << bit
        for bit, code in enumerate(np.flatnonzero(counts > harmless).tolist())
    }
    return [code_to_bit.get(code, 0) for code in codes.tolist()]
