"""Removal of long repeated byte substrings, using partitioned suffix arrays.

A single suffix array would be many times the size of the corpus. Only suffixes with the same first
`length` bytes need to be co-located, and those share a minimizer: the short n-gram with the lowest
hash in that prefix. Each text is therefore split into segments of consecutive suffixes with the
same minimizer. Segments with a unique minimizer are skipped. The rest are shuffled by minimizer and
their suffixes sorted by bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes that still
share a bucket at depth `length` are duplicates.

Skewed minimizers, which have too many segments for one task, are not shuffled. Their suffixes are
refined locally, using 128-bit hashes as bucket IDs that are consistent across blocks, and only the
final bucket sizes are aggregated.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from chartloom.llm import corpus
from chartloom.llm.arrays import (
    RemovalSpans,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
    valid_window_mask,
    compute_window_hashes,
)
from chartloom.llm.exchange import (
    BLOCK_BYTES,
    REPLY_SCHEMA,
    DocumentBlocks,
    BlockKeyIndex,
)

# Size of the q-grams used for initial bucketing; each fills one machine word.
_QGRAM_BYTES = 8
# Bytes processed per batch, chosen so that intermediate arrays fit in the CPU cache.
_STRIDE = 1 << 15
_HALF_WORD_BITS = np.uint64(32)
_SEGMENT_SCHEMA = "minimizer BIGINT, segment BINARY, places ARRAY<BIGINT>"
_SCHEMA = f"doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, spans {RemovalSpans.SPANS_TYPE}, kept BINARY"


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    crowded: int = 1024,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the removed `spans` as byte
    offsets, and the `kept` bytes, which may end mid-character. All occurrences are removed, even if
    they overlap or are in the same document, but matches never cross document boundaries. `crowded`
    is the skew threshold, the maximum number of segments per minimizer that a task sorts; it does
    not affect the result.

    A null text is treated as empty, and nothing is removed from texts shorter than `length`. Texts
    are never truncated. IDs, even null or duplicate ones, do not affect matching, so a duplicate
    row counts as another occurrence. Other columns are ignored, and empty input returns no rows.
    """
    if length < _QGRAM_BYTES:
        raise ValueError(f"strings must be at least {_QGRAM_BYTES} bytes long")
    search = _SuffixSearch(length, crowded)
    blocks = DocumentBlocks(docs.select(corpus.doc_id(), corpus.text()), block_bytes)
    minimizer_counts = blocks.ask(search.minimizers, np.add).merged()
    duplicate_spans = (
        blocks.map(search.shared_segments, _SEGMENT_SCHEMA, minimizer_counts)
        .withColumn("shard", pmod(xxhash64("minimizer"), lit(blocks.shards)))
        .groupBy("shard")
        .applyInArrow(lambda segments: search.repeats(segments), REPLY_SCHEMA)
    )
    bucket_sizes = blocks.ask(search.crowded_buckets, np.add, minimizer_counts).merged()
    return blocks.map(
        search.cut, _SCHEMA, minimizer_counts, duplicate_spans, bucket_sizes
    ).drop("block")


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes of `data` sorted by their first `depth` bytes, and their bucket pointers.

    A suffix's pointer is the start index of its bucket in the suffix array. Suffixes are initially
    bucketed by their leading q-gram. Each bucket with multiple suffixes is sorted by the pointers
    at a later text offset and split where they differ. Pointers are updated in place, so each round
    builds on the previous one and doubles the sorted prefix length.
    Suffixes shorter than a q-gram are excluded.
    """
    qgrams = _encode_qgrams(data)
    suffixes = np.argsort(qgrams)
    # Pointers past the end sort before every bucket.
    pointers = np.full(len(suffixes) + depth, -1)
    ranks = np.arange(len(suffixes))
    active_suffixes = suffixes.copy()
    keys = qgrams[suffixes]
    sorted_depth = _QGRAM_BYTES
    while True:
        bounds = find_run_offsets(keys)
        sizes = np.diff(bounds)
        buckets = np.repeat(ranks[bounds[:-1]], sizes)
        suffixes[ranks], pointers[active_suffixes] = active_suffixes, buckets
        unsorted = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if sorted_depth >= depth or not len(unsorted):
            return suffixes, pointers[: len(suffixes)]
        offset = min(sorted_depth, depth - sorted_depth)
        ranks = ranks[unsorted]
        active_suffixes = active_suffixes[unsorted]
        keys = (buckets[unsorted] << 32) + pointers[active_suffixes + offset]
        order = np.argsort(keys, kind="stable")
        active_suffixes = active_suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset


@dataclass(frozen=True)
class _SuffixSearch:
    """The per-block passes, and the per-shard suffix sort that runs between them."""

    length: int
    crowded: int

    def minimizers(self, documents: pa.RecordBatch) -> tuple[np.ndarray, int]:
        return self._segments(*flatten_bytes(documents["text"]))[0], 1

    def shared_segments(
        self, documents: pa.RecordBatch, minimizer_counts: np.ndarray
    ) -> pa.Table:
        """Return the distinct segments to shuffle, each with all of its positions in the block."""
        data, offsets = flatten_bytes(documents["text"])
        keys, starts, stops = self._segments(data, offsets)
        counts = BlockKeyIndex(keys).spread(minimizer_counts)
        candidates = np.column_stack(
            [keys.view(np.int64), starts, stops + self.length - 1]
        )
        text_bytes = data.tobytes()
        positions = defaultdict(list)
        for key, start, stop in candidates[
            (counts > 1) & (counts <= self.crowded)
        ].tolist():
            positions[key, text_bytes[start:stop]].append(start)
        return pa.table(
            {
                "minimizer": pa.array([key for key, _ in positions], pa.int64()),
                "segment": pa.array([segment for _, segment in positions], pa.binary()),
                "places": pa.array(positions.values(), pa.list_(pa.int64())),
            }
        )

    def repeats(self, segments: pa.Table) -> pa.Table:
        """Return reply rows with the start and stop offsets of each duplicate span in its block."""
        segments = segments.sort_by(
            [("minimizer", "ascending"), ("segment", "ascending")]
        )
        encoded = segments["segment"].combine_chunks().dictionary_encode()
        positions = segments["places"].combine_chunks()
        row_offsets = find_run_offsets(encoded.indices.to_numpy())
        occurrence_offsets = positions.offsets.to_numpy()[row_offsets]
        minimizer_offsets = find_run_offsets(
            segments["minimizer"].to_numpy()[row_offsets[:-1]]
        )
        segment_ids, spans = self._stretches(
            encoded.dictionary, np.diff(occurrence_offsets), minimizer_offsets
        )

        occurrence_indices = concat_ranges(
            occurrence_offsets[segment_ids], occurrence_offsets[segment_ids + 1]
        )
        spans = np.repeat(spans, np.diff(occurrence_offsets)[segment_ids], axis=0)
        spans += positions.values.to_numpy()[occurrence_indices, None]
        routing_keys = segments.select(["block", "shard"]).take(
            positions.value_parent_indices()
        )
        values = to_binary_array(spans, np.arange(len(occurrence_indices) + 1))
        return routing_keys.take(occurrence_indices).append_column("values", values)

    def crowded_buckets(
        self, documents: pa.RecordBatch, minimizer_counts: np.ndarray
    ) -> tuple:
        return (
            self._crowded_suffixes(*flatten_bytes(documents["text"]), minimizer_counts)[
                1
            ],
            1,
        )

    def cut(
        self,
        documents: pa.RecordBatch,
        minimizer_counts: np.ndarray,
        duplicate_spans: np.ndarray,
        bucket_sizes: np.ndarray,
    ) -> pa.Table:
        data, offsets = flatten_bytes(documents["text"])
        suffixes, buckets = self._crowded_suffixes(data, offsets, minimizer_counts)
        suffixes = suffixes[BlockKeyIndex(buckets).spread(bucket_sizes) > 1]
        starts = np.concatenate([duplicate_spans[0::2], suffixes])
        removal = RemovalSpans(
            starts,
            np.concatenate([duplicate_spans[1::2], suffixes + self.length]),
            offsets,
        )
        retained_bytes, retained_offsets = removal.apply(data)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(offsets - retained_offsets),
                "spans": removal.spans(),
                "kept": to_binary_array(retained_bytes, retained_offsets),
            }
        )

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the minimizer hash, start and stop of each run of suffixes sharing a minimizer."""
        is_valid_start = valid_window_mask(offsets, self.length)
        ngram_size = max(_QGRAM_BYTES, self.length // 6)
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for batch_start in range(0, len(data) - self.length + 1, _STRIDE):
            hashes = _compute_bucket_hashes(
                data[batch_start : batch_start + _STRIDE + self.length - 1], ngram_size
            )
            min_positions = _find_minimizer_positions(
                hashes, self.length - ngram_size + 1
            )
            min_positions[
                ~is_valid_start[batch_start : batch_start + len(min_positions)]
            ] = -1
            bounds = find_run_offsets(min_positions)
            valid_runs = np.flatnonzero(min_positions[bounds[:-1]] >= 0)
            starts = bounds[valid_runs]
            stops = bounds[valid_runs + 1]
            parts.append(
                (
                    hashes[min_positions[starts]],
                    batch_start + starts,
                    batch_start + stops,
                )
            )
        return tuple(map(np.concatenate, zip(*parts)))

    def _stretches(
        self,
        segments: pa.Array,
        occurrence_counts: np.ndarray,
        minimizer_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each duplicate span's segment index and its (start, stop) within that segment."""
        data, offsets = flatten_bytes(segments)
        is_valid_start = valid_window_mask(offsets, self.length)
        # Segments were deduplicated, so mark the suffixes of any that occurred more than once.
        is_duplicate = is_valid_start & np.repeat(
            occurrence_counts > 1, np.diff(offsets)
        )
        has_multiple_segments = np.diff(minimizer_offsets) > 1
        starts = offsets[minimizer_offsets[:-1][has_multiple_segments]]
        stops = offsets[minimizer_offsets[1:][has_multiple_segments]]
        batch_offsets = find_run_offsets(
            sizes_to_offsets(stops - starts)[:-1] // _STRIDE
        )
        for start, stop in itertools.pairwise(batch_offsets):
            positions = concat_ranges(starts[start:stop], stops[start:stop])
            valid_indices = np.flatnonzero(is_valid_start[positions])
            buckets = sort_suffixes(data[positions], self.length)[1][valid_indices]
            is_duplicate[
                positions[valid_indices[np.bincount(buckets)[buckets] > 1]]
            ] = True

        runs = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        segment_ids = np.searchsorted(offsets, runs[:, 0], "right") - 1
        return segment_ids, runs - offsets[segment_ids, None] + [0, self.length - 1]

    def _crowded_suffixes(
        self, data: np.ndarray, offsets: np.ndarray, minimizer_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes of skewed minimizers and their full-depth bucket hashes."""
        if not (minimizer_counts > self.crowded).any():
            return np.empty(0, np.int64), np.empty((0, 2), np.uint64)
        keys, starts, stops = self._segments(data, offsets)
        is_skewed = BlockKeyIndex(keys).spread(minimizer_counts) > self.crowded
        suffixes = concat_ranges(starts[is_skewed], stops[is_skewed])
        buckets = np.empty((len(suffixes), 2), np.uint64)
        for start, stop in itertools.pairwise(find_run_offsets(suffixes // _STRIDE)):
            positions = suffixes[start:stop]
            chunk = data[positions[0] : positions[-1] + self.length]
            for seed in range(2):
                buckets[start:stop, seed] = _compute_bucket_hashes(
                    chunk, self.length, seed
                )[positions - positions[0]]
        return suffixes, buckets


def _encode_qgrams(data: np.ndarray) -> np.ndarray:
    """Encode the q-gram at each position as an integer that preserves lexicographic order."""
    return np.ndarray(
        max(0, len(data) - _QGRAM_BYTES + 1), ">u8", data, strides=1
    ).astype(np.uint64)


def _compute_bucket_hashes(data: np.ndarray, depth: int, seed: int = 0) -> np.ndarray:
    """Return each suffix's bucket ID at `depth`, a hash of the buckets it is refined from."""
    return compute_window_hashes(
        mix64(mix64(_encode_qgrams(data)) + np.uint64(seed)), depth, _QGRAM_BYTES
    )


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` hashes.

    Only the upper 32 bits are compared, and ties go to the earliest position.
    """
    minima = hashes >> _HALF_WORD_BITS << _HALF_WORD_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.int32)
