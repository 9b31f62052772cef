"""Executor-side helpers for hashing word n-grams and computing MinHash band keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartloom.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    valid_window_mask,
    compute_window_hashes,
)


def hash_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word n-grams, and the per-text offsets.

    A text with fewer than `width` words is padded to produce a single n-gram.
    """
    words = TokenizedTexts(texts)
    pad_counts = np.maximum(width - np.diff(words.offsets), 0)
    padded = np.insert(words.hashes()[0], np.repeat(words.offsets[1:], pad_counts), 0)
    offsets = words.offsets + sizes_to_offsets(pad_counts)
    hashes = compute_window_hashes(padded, width)
    is_valid_window = valid_window_mask(offsets, width)[: len(hashes)]
    return hashes[is_valid_window], offsets - (width - 1) * np.arange(len(offsets))


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, max_hashes: int
    ) -> LshBanding:
        """Return the most selective banding that achieves `recall` at the given `similarity`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set. Every set must be non-empty."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        values = (mix64(hashes) >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(values)
        band_keys = np.repeat(seeds[: self.bands, None], len(offsets) - 1, axis=1)
        for hash_index, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[:-1]
            )
            band_keys[hash_index // self.rows] = mix64(
                band_keys[hash_index // self.rows] + min_hashes
            )
        return band_keys.T.view(np.int64)
