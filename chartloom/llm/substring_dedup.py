"""Deduplication of passages found in earlier documents, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue.
Whatever the offset between two copies of a passage, both reach a covered position at the same word
within one period. Short windows (anchors) are therefore hashed only at covered positions, and every
long match still shares one. Only shared anchors are extended to the full windows containing them,
and matching windows are reduced to their minimum document ID. No pairwise comparison is needed.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartloom.llm import corpus
from chartloom.llm.arrays import (
    RemovalSpans,
    TokenizedTexts,
    to_list_array,
    valid_window_mask,
    compute_window_hashes,
)
from chartloom.llm.exchange import BLOCK_BYTES, DocumentBlocks, BlockKeyIndex

# Periods with a perfect (sparsest possible) difference cover: n residues for n * (n - 1) + 1.
_PERIODS = (1, 3, 7, 13, 21, 31)
_MAX_DOC_ID = np.iinfo(np.int64).max
_SCHEMA = f"doc_id BIGINT, n_words BIGINT, n_removed BIGINT, spans {RemovalSpans.SPANS_TYPE}, kept_text STRING"


def remove_seen_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every passage of `window` words that also occurs in a document with a lower ID.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the removed `spans` as word
    offsets, and `kept_text` joined by single spaces. Windows are taken from the original text and
    compared by 128-bit hash.

    A null text is treated as empty, and nothing is removed from texts shorter than `window`. Texts
    are never truncated. Rows with the same ID are not deduplicated against each other, and null IDs
    sort last. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    # Anchors span at least a third of the window, which keeps spurious matches rare.
    period = max(period for period in _PERIODS if period <= max(1, 2 * window // 3))
    search = _PassageSearch(window, period, find_difference_cover(period))
    blocks = DocumentBlocks(docs.select(corpus.doc_id(), corpus.text()), block_bytes)
    anchor_counts = blocks.ask(search.anchors, np.add).merged()
    min_doc_ids = blocks.ask(search.windows, np.minimum, anchor_counts).merged()
    return blocks.map(search.cut, _SCHEMA, anchor_counts, min_doc_ids).drop("block")


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences produce every residue modulo `period`."""
    # Every cover has two residues that differ by one, so it can be shifted to include 0 and 1.
    candidates = (
        (0, 1, *residues)[:period]
        for size in range(period)
        for residues in itertools.combinations(range(2, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


@dataclass(frozen=True)
class _PassageSearch:
    """The three per-block passes: hash anchors, hash candidate windows and remove duplicates."""

    window: int
    period: int
    cover: tuple[int, ...]

    def anchors(self, documents: pa.RecordBatch) -> tuple[np.ndarray, int]:
        words = TokenizedTexts(documents["text"])
        return self._anchors(words, words.hashes())[1], 1

    def windows(self, documents: pa.RecordBatch, anchor_counts: np.ndarray) -> tuple:
        words = TokenizedTexts(documents["text"])
        starts, hashes = self._extended(words, anchor_counts)
        return hashes, _get_doc_ids_at(starts, words, documents)

    def cut(
        self,
        documents: pa.RecordBatch,
        anchor_counts: np.ndarray,
        min_doc_ids: np.ndarray,
    ) -> pa.Table:
        words = TokenizedTexts(documents["text"])
        starts, hashes = self._extended(words, anchor_counts)
        duplicate_starts = starts[
            BlockKeyIndex(hashes).spread(min_doc_ids)
            < _get_doc_ids_at(starts, words, documents)
        ]
        removal = RemovalSpans(
            duplicate_starts, duplicate_starts + self.window, words.offsets
        )
        retained_ids, offsets = removal.apply(words.ids)
        separator = pa.scalar(" ", words.vocabulary.type)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - offsets),
                "spans": removal.spans(),
                "kept_text": pc.binary_join(
                    to_list_array(words.vocabulary.take(retained_ids), offsets),
                    separator,
                ),
            }
        )

    def _anchors(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the anchors."""
        width = self.window - self.period + 1
        positions = np.arange(len(words.ids)) - np.repeat(
            words.offsets[:-1], np.diff(words.offsets)
        )
        is_covered = np.isin(np.arange(self.period), self.cover)[
            positions % self.period
        ]
        starts = np.flatnonzero(is_covered & valid_window_mask(words.offsets, width))
        return starts, compute_window_hashes(hashes[0], width)[starts]

    def _extended(
        self, words: TokenizedTexts, anchor_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the full windows containing a shared anchor."""
        hashes = words.hashes()
        anchor_starts, anchor_hashes = self._anchors(words, hashes)
        shared_starts = anchor_starts[
            BlockKeyIndex(anchor_hashes).spread(anchor_counts) > 1
        ]
        has_shared_anchor = np.zeros(len(words.ids), bool)
        for offset in range(self.period):
            has_shared_anchor[np.maximum(shared_starts - offset, 0)] = True
        starts = np.flatnonzero(
            has_shared_anchor & valid_window_mask(words.offsets, self.window)
        )
        return starts, np.column_stack(
            [compute_window_hashes(row, self.window)[starts] for row in hashes]
        )


def _get_doc_ids_at(
    starts: np.ndarray, words: TokenizedTexts, documents: pa.RecordBatch
) -> np.ndarray:
    doc_ids = documents["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    return doc_ids[np.searchsorted(words.offsets, starts, "right") - 1]
