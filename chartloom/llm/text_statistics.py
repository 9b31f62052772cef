"""Numeric writing-style features for text in any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartloom.llm.arrays import (
    TokenizedTexts,
    flatten_bytes,
    offsets_to_doc_indices,
    find_run_offsets,
    sum_by_document,
)

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*<=>@^_|~",
    "line_breaks": "\n",
}

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    "stutters",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    *_BYTE_CLASSES,
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order.

    Ratios are square-root transformed to stabilize their variance.
    """
    words, (data, byte_offsets) = TokenizedTexts(texts), flatten_bytes(texts)
    n_words = np.diff(words.offsets)
    doc_indices = offsets_to_doc_indices(words.offsets)
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(np.diff(byte_offsets), 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    prev_ids = np.roll(words.ids, 1)
    prev_ids[words.offsets[:-1][n_words > 0]] = -1

    n_distinct_words, mode_counts = _count_distinct_and_mode(
        words.ids, doc_indices, len(texts)
    )
    bigram_hashes = prev_ids.astype(np.uint32) * np.uint32(
        0x9E3779B1
    ) + words.ids.astype(np.uint32)
    word_counts = [
        sum_by_document(word_lengths <= 3, words.offsets),
        sum_by_document(words.ids == prev_ids, words.offsets),
        n_words - n_distinct_words,
        np.maximum(mode_counts - 1, 0),
        n_words - _count_distinct_and_mode(bigram_hashes, doc_indices, len(texts))[0],
    ]
    ratios = np.column_stack(
        [
            *(word_counts * per_word),
            *(_count_byte_classes(data, byte_offsets) * per_byte),
        ]
    )
    length_features = np.column_stack(
        [n_words, sum_by_document(word_lengths, words.offsets) * per_word]
    )
    return np.hstack([np.log1p(length_features), np.sqrt(ratios)])


def _count_distinct_and_mode(
    values: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's number of distinct 32-bit values and the frequency of its mode."""
    sorted_keys = np.sort(doc_indices << 32 | values)
    run_offsets = find_run_offsets(sorted_keys)
    run_doc_indices = sorted_keys[run_offsets[:-1]] >> 32
    mode_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(mode_counts, run_doc_indices, np.diff(run_offsets))
    return np.bincount(run_doc_indices, minlength=n_docs), mode_counts


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    class_ids = np.frombuffer(
        data.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    positions_by_class = (
        np.flatnonzero(class_ids == i + 1) for i in range(len(_BYTE_CLASSES))
    )
    return np.array(
        [
            np.diff(np.searchsorted(positions, offsets))
            for positions in positions_by_class
        ]
    )
