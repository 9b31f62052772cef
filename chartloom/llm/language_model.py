"""Text scoring with a byte-level PPM model and a word unigram baseline.

PPM is prediction by partial matching (Cleary and Witten, 1984). The model is a trie of byte
contexts, read backwards from the byte to predict. A byte is coded in the longest context in which
it was observed. Each longer context first codes an escape, estimated by method D, and the bytes
observed in it are excluded from the shorter contexts.

The trie is distributed. Its branches below depth two are built in separate tasks, whose only shared
input is the table of byte bigram counts. Since the model is trained before scoring, a byte's code
length depends only on its n-gram, and is computed once per distinct n-gram in the corpus.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log10,
    log2,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from chartloom.llm import corpus
from chartloom.llm.arrays import (
    TokenizedTexts,
    factorize,
    flatten_bytes,
    sum_by_document,
    valid_window_mask,
)
from chartloom.llm.exchange import (
    BLOCK_BYTES,
    DocumentBlocks,
    ShardMessages,
    BlockKeyIndex,
)

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = 0xFF
_ALPHABET_SIZE = 256
# Additive smoothing constant for the unigram baseline.
_SMOOTHING = 0.1
_SUMS_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_words BIGINT, known_words BIGINT, log_counts DOUBLE, "
    "n_bytes BIGINT, score DOUBLE"
)


def score_texts(
    docs: DataFrame, held_out: Column, order: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on all documents for which `held_out` is not true, and score every document.

    Returns one row per input row with `doc_id`, `held_out`, and:

    - `score`: the log10 probability of the text's bytes and end marker, given up to `order` bytes
      of context. Text is ASCII-lowercased first.
    - `bits_per_byte`: the same score expressed as a code length.
    - `base_score`: the log10 probability of the text's tokens (its words and an end marker) under
      a smoothed unigram model.
    - `n_tokens`, `n_known`: the text's token count, and how many of those were seen in training.
    - `train_tokens`: the total number of training tokens.

    Null text is treated as empty and has only the end marker. Texts are never truncated. Ids do not
    affect scoring and may be null or duplicated, so a duplicate row is counted twice in training.
    With no training data, all bytes are equally likely. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 2 <= order <= 6:
        raise ValueError("the order must be between 2 and 6")
    is_held_out = held_out.eqNullSafe(True).alias("held_out")
    blocks = DocumentBlocks(
        docs.select(corpus.doc_id(), corpus.text(), is_held_out), block_bytes
    )
    bigram_counts = _collect_bigram_counts(blocks)
    word_messages = blocks.ask(_extract_words_with_training_mask, np.add)
    ngram_messages = blocks.ask(
        functools.partial(_extract_ngrams_with_training_mask, order=order), np.add
    )
    ngram_scores_df = _score_ngrams(ngram_messages, bigram_counts, order, blocks.shards)
    doc_scores_df = blocks.map(
        functools.partial(_aggregate_document_scores, order=order),
        _SUMS_SCHEMA,
        word_messages.merged(),
        ngram_messages.looked_up(ngram_scores_df),
    )
    return _with_baseline(
        doc_scores_df, word_messages, ends=int(bigram_counts[BOUNDARY].sum())
    )


def compute_log_probabilities(
    ngrams: np.ndarray, ngram_counts: np.ndarray, bigram_counts: np.ndarray, order: int
) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte, given the preceding bytes.

    N-grams are packed little-endian, and `ngrams` must contain complete branches of the trie.
    `ngram_counts` holds their training counts, and `bigram_counts[byte, previous]` is corpus-wide.
    """
    # Append the bigrams as extra n-grams. Only their counts are used in the two shortest contexts.
    seen_bigrams = np.flatnonzero(bigram_counts)
    entries = np.concatenate([ngrams, seen_bigrams << 8 * (order - 1)])
    branch_weights = np.concatenate([ngram_counts, np.zeros_like(seen_bigrams)])
    root_weights = np.concatenate(
        [np.zeros_like(ngram_counts), bigram_counts.ravel()[seen_bigrams]]
    )

    probability = np.ones(len(entries))
    is_coded = np.zeros(len(entries), bool)
    child = np.zeros(len(entries), int)
    is_edge_representative = False
    num_excluded_bytes = 0
    for depth in range(order, -1, -1):
        suffixes = entries >> 8 * (order - depth)
        edge = factorize(suffixes)[0]
        node = factorize(suffixes & (1 << 8 * depth) - 1)[0]
        weights = branch_weights if depth >= 2 else root_weights
        count = np.bincount(edge, weights)[edge]
        excluded_count = np.bincount(child, count * is_edge_representative)[child]
        total = np.bincount(node, weights)[node] - excluded_count
        is_edge_representative = (
            np.diff(np.maximum.accumulate(edge), prepend=-1) > 0
        ) & (count > 0)
        num_seen_bytes = np.bincount(node, is_edge_representative)[node]

        numerator = np.where(
            count > 0, count - 0.5, 0.5 * (num_seen_bytes - num_excluded_bytes)
        )
        is_active = ~is_coded & (total > 0)
        probability[is_active] *= numerator[is_active] / total[is_active]
        is_coded |= count > 0
        child, num_excluded_bytes = node, num_seen_bytes
    probability[~is_coded] /= _ALPHABET_SIZE - num_excluded_bytes[~is_coded]
    return np.log10(probability[: len(ngrams)])


def _collect_bigram_counts(blocks: DocumentBlocks) -> np.ndarray:
    """Collect the training set's byte bigram counts to the driver (at most 65,536 rows)."""
    counts_df = (
        blocks.map(_count_bigrams, "pair BIGINT, count BIGINT")
        .groupBy("pair")
        .sum("count")
    )
    bigram_counts = np.zeros(_ALPHABET_SIZE**2, np.int64)
    for bigram, count in counts_df.collect():
        bigram_counts[bigram] = count
    return bigram_counts.reshape(_ALPHABET_SIZE, _ALPHABET_SIZE)


def _score_ngrams(
    ngram_messages: ShardMessages,
    bigram_counts: np.ndarray,
    order: int,
    num_groups: int,
) -> DataFrame:
    """Replace n-gram totals with log probabilities. The alphabet bounds each trie branch's size."""

    def score_group(rows: pa.Table) -> pa.Table:
        log_probs = compute_log_probabilities(
            rows["key"].to_numpy(), rows["value"].to_numpy(), bigram_counts, order
        )
        return pa.table(
            {"shard": rows["shard"], "key": rows["key"], "value": log_probs}
        )

    branch_key = shiftright("key", 8 * (order - 2)).bitwiseAND(_ALPHABET_SIZE**2 - 1)
    counts_df = ngram_messages.totals().withColumn(
        "group", pmod(xxhash64(branch_key), lit(num_groups))
    )
    return counts_df.groupBy("group").applyInArrow(
        score_group, "shard BIGINT, key BIGINT, value DOUBLE"
    )


def _with_baseline(
    doc_scores_df: DataFrame, word_messages: ShardMessages, ends: int
) -> DataFrame:
    training_stats_df = word_messages.totals().agg(
        struct(
            (zeroifnull(F.sum("value")) + ends).alias("tokens"),
            (count_if(col("value") > 0) + min(ends, 1)).alias("distinct"),
        )
    )
    n_tokens = col("n_words") + 1
    smoothed_total = col("trained.tokens") + _SMOOTHING * (col("trained.distinct") + 1)
    log_counts = col("log_counts") + log10(lit(ends + _SMOOTHING))
    return doc_scores_df.withColumn("trained", training_stats_df.scalar()).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known_words") + min(ends, 1)).alias("n_known"),
        col("trained.tokens").alias("train_tokens"),
        (log_counts - n_tokens * log10(smoothed_total)).alias("base_score"),
        "score",
        (-col("score") * log2(lit(10)) / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _extract_ngrams(
    documents: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker, and the per-document offsets."""
    data, offsets = flatten_bytes(pc.ascii_lower(documents["text"]))
    doc_indices = np.arange(len(offsets))
    pad_positions = np.concatenate(
        [np.repeat(offsets, order + 1)[1:], np.full(8, len(data))]
    )
    padded = np.insert(data, pad_positions, BOUNDARY)
    is_valid_window = valid_window_mask(offsets + doc_indices * (order + 1), order + 1)
    ngrams = np.ndarray(len(is_valid_window), "<u8", padded, strides=1)[is_valid_window]
    ngrams &= np.uint64((1 << 8 * (order + 1)) - 1)
    return ngrams, offsets + doc_indices


def _extract_word_hashes(documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(documents["text"]))
    return words.hashes()[0], words.offsets


def _training_mask(documents: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(
        ~documents["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )


def _extract_words_with_training_mask(
    documents: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = _extract_word_hashes(documents)
    return word_hashes, _training_mask(documents, offsets)


def _extract_ngrams_with_training_mask(
    documents: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, offsets = _extract_ngrams(documents, order)
    return ngrams, _training_mask(documents, offsets)


def _count_bigrams(documents: pa.RecordBatch) -> pa.Table:
    bigrams, _ = _extract_ngrams(documents.filter(pc.invert(documents["held_out"])), 1)
    counts = np.bincount(bigrams.view(np.int64))
    return pa.table({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})


def _aggregate_document_scores(
    documents: pa.RecordBatch,
    word_counts: np.ndarray,
    gram_scores: np.ndarray,
    order: int,
) -> pa.Table:
    word_hashes, word_offsets = _extract_word_hashes(documents)
    counts = BlockKeyIndex(word_hashes).spread(word_counts)
    ngrams, ngram_offsets = _extract_ngrams(documents, order)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "held_out": documents["held_out"],
            "n_words": np.diff(word_offsets),
            "known_words": sum_by_document(counts > 0, word_offsets),
            "log_counts": sum_by_document(np.log10(counts + _SMOOTHING), word_offsets),
            "n_bytes": np.diff(ngram_offsets) - 1,
            "score": sum_by_document(
                BlockKeyIndex(ngrams).spread(gram_scores.view(np.float64)),
                ngram_offsets,
            ),
        }
    )
