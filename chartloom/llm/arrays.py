"""NumPy and Arrow utilities for processing text on executors.

Documents are stored as ragged arrays: their items are concatenated into one flat array, and
`offsets` holds the start of each document followed by the end of the last one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
_ROW_BYTES = 64


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to `target_bytes` of `text` per batch, exceeding it by at most one row."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        row_ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while start < len(row_ends):
            stop = min(
                int(np.searchsorted(row_ends, consumed_bytes + remaining_bytes)) + 1,
                len(row_ends),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= row_ends[stop - 1] - consumed_bytes
            start, consumed_bytes = stop, row_ends[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items (or rows of items) between consecutive offsets into binary values."""
    items = np.ascontiguousarray(items)
    item_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_bytes),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_doc_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the document index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each document, returning 0 for empty documents."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes and the unique keys in order of appearance. Keys may be array rows."""
    if keys.ndim == 1:
        encoded = pa.array(keys).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
    encoded = to_binary_array(keys, np.arange(len(keys) + 1)).dictionary_encode()
    unique_keys = flatten_bytes(encoded.dictionary)[0].view(keys.dtype)
    return encoded.indices.to_numpy(), unique_keys.reshape(-1, keys.shape[1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * _MIX_A
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_B
    return mixed


def compute_window_hashes(
    hashes: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Extend sliding-window hashes from `current_width` items to `width` items."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width = current_width + step
    return hashes


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions where a window of `width` items fits in its document."""
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - width + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


class TokenizedTexts:
    """Whitespace-tokenized texts, stored as `ids` into a shared `vocabulary`."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = ids[is_word]
        self.offsets: np.ndarray = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]

    def hashes(self) -> np.ndarray:
        """Return a (2, num_words) array of independent 64-bit hashes, stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocab_bytes)), "<u8"
        )
        return digests.reshape(-1, 2).T.take(self.ids, axis=1)


class RemovalSpans:
    """Spans to remove, with overlapping or adjacent spans merged within each document."""

    SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"

    def __init__(self, starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray):
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_stops[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        self._starts = starts[is_boundary[:-1]]
        self._stops = max_stops[is_boundary[1:]]
        self._owner = doc_indices[is_boundary[:-1]]
        self._offsets = offsets
        self._span_offsets = np.searchsorted(self._owner, np.arange(len(offsets)))

    def spans(self) -> pa.Array:
        """Return each document's spans, relative to the start of that document."""
        doc_starts = self._offsets[self._owner]
        bounds = [self._starts - doc_starts, self._stops - doc_starts]
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]), self._span_offsets
        )

    def apply(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Remove the spans and return the remaining items with their updated offsets."""
        boundaries = np.column_stack([self._starts, self._stops]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(items))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_before = sizes_to_offsets(self._stops - self._starts)[
            self._span_offsets
        ]
        return items[keep_mask], self._offsets - removed_before
