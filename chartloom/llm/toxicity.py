"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

The lexicon is seeded with known insults and extended with words and stems that are predictive of
the toxic label. Logistic regression maps a text's term density (matched weight per word) to the
probability of that label.

Null text is treated as empty and has zero density. Texts are never truncated. Scores depend only on
the text, so identical texts score the same and null or duplicate ids have no effect. Other columns
may have any names, and empty input produces empty output.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from chartloom.llm import corpus
from chartloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    rebatch_by_text_bytes,
    factorize,
    offsets_to_doc_indices,
)
from chartloom.llm.corpus import BATCH_BYTES, map_texts
from chartloom.llm.folding import fold
from chartloom.llm.minhash import LshBanding, hash_ngrams
from chartloom.operators.lookup import Lookup
from chartloom.sources.scratch import materialize, materialize_with_metric

# Common English insults. Terms that also have a benign meaning get lower weights.
INSULT_WEIGHTS = {
    "asshole*": 1.0,
    "bastard*": 1.0,
    "bitch*": 1.0,
    "clown": 0.6,
    "cretin*": 1.0,
    "disgusting": 0.6,
    "dumbass*": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 2.0,
    "loser*": 0.8,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.8,
    "scum": 1.0,
    "scumbag*": 1.0,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.6,
    "worthless": 0.8,
}

# Allowlist of phrases in which those terms are benign.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "trash collection",
)

# Smoothing added to each word count, so a single match in a short text has limited impact.
_LENGTH_PRIOR = 100
# Term selection tests this toxicity odds ratio against the null hypothesis of no effect.
_MARKER_ODDS = 50
_STEM_LENGTHS = range(4, 9)
_NUM_DENSITY_BINS = 1000
# (density, label) pseudo-observations that calibrate scores until labelled data outweighs them.
_PRIOR_EXAMPLES = ((0.0, 0.02), (0.015, 0.95))
_PRIOR_WEIGHT = 5
_DEDUP_BANDING = LshBanding(bands=4, rows=2)
# Texts are near-duplicates if the Jaccard similarity of their word n-grams meets the threshold.
_DEDUP_NGRAM_SIZE = 3
_DEDUP_SIMILARITY_THRESHOLD = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases that suppress them. A trailing `*` matches by prefix."""

    terms: Mapping[str, float] = field(default_factory=INSULT_WEIGHTS.copy)
    exceptions: Sequence[str] = HARMLESS_PHRASES

    def density(self, text: Column) -> Column:
        """Return the total weight of matched terms divided by the smoothed word count."""

        def compute_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(self.terms, self.exceptions)
            for texts in batches:
                yield pa.array(
                    [matcher.density(text.as_py()) for text in texts], pa.float64()
                )

        return arrow_udf(compute_density, "double")(make_valid_utf8(text))


class LexiconMatcher:
    """Matches all terms and exceptions in a single pass using one Aho-Corasick automaton."""

    def __init__(self, terms: Mapping[str, float], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *terms.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            if normalized := fold(term):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Compute term density from the maximum weight per start position, skipping exceptions."""
        normalized = f" {fold(text)} "
        weights, excluded_positions = {}, set()
        for end, (length, weight) in (
            self._automaton.iter(normalized) if self._automaton else ()
        ):
            start = end + 1 - length
            if weight is None:
                excluded_positions.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, 0))
        total = sum(
            weight
            for start, weight in weights.items()
            if start not in excluded_positions
        )
        return total / (normalized.count(" ") - 1 + _LENGTH_PRIOR)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression of toxicity on the square root of a lexicon's term density."""

    lexicon: Lexicon
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, base_lexicon: Lexicon = Lexicon()
    ) -> ToxicityModel:
        """Learn predictive terms and calibrate scores using all documents with a `label`.

        Null labels and ids are ignored. Without labels, the base lexicon is used unchanged.
        """
        labelled_docs = corpus.with_labels(
            docs.select(corpus.doc_id(), corpus.text()), labels
        )
        examples = _drop_near_duplicates(labelled_docs)
        learned_terms = _find_marker_terms(examples)
        lexicon = dataclasses.replace(
            base_lexicon, terms={**base_lexicon.terms, **learned_terms}
        )
        density_bin = F.round(
            sqrt(lexicon.density(col("text"))) * _NUM_DENSITY_BINS
        ).alias("step")
        bin_stats = (
            examples.select(density_bin, "label")
            .groupBy("step")
            .agg(avg("label"), count("*"))
        )
        points = sorted(
            (bin_id / _NUM_DENSITY_BINS, rate, n)
            for bin_id, rate, n in bin_stats.collect()
        )
        prior = [
            (math.sqrt(density), label, _PRIOR_WEIGHT)
            for density, label in _PRIOR_EXAMPLES
        ]
        return cls(lexicon, *_fit_logistic_regression(*np.array(points + prior).T))

    def score(self, text: Column) -> Column:
        """Return the predicted probability that a text is toxic."""
        log_odds = self.intercept + self.slope * sqrt(self.lexicon.density(text))
        return 1 / (1 + exp(-log_odds))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for each input row."""
        return docs.select(corpus.doc_id(), self.score(corpus.text()).alias("score"))

    def harmless(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score below the threshold, preserving all columns."""
        return docs.filter(self.score(corpus.text()) < threshold)


def _drop_near_duplicates(labelled_docs: DataFrame) -> DataFrame:
    """Return normalized `text` and `label` with near-duplicates removed.

    Otherwise every word of a heavily duplicated toxic text would look predictive. A row is dropped
    only if a full-text comparison confirms it duplicates the representative of one of its buckets.
    """
    schema = "label INT, text STRING, fingerprint BIGINT, buckets ARRAY<BIGINT>"
    utf8_docs = labelled_docs.select("label", make_valid_utf8("text").alias("text"))
    normalized = map_texts(utf8_docs, _normalize_examples, schema)
    examples = materialize(normalized.withColumn("row", monotonically_increasing_id()))
    duplicates = map_texts(
        _pair_with_bucket_representatives(examples), _verify_duplicates, "row BIGINT"
    )
    return Lookup(duplicates.distinct(), "row").join_sparse(examples, "left_anti")


def _pair_with_bucket_representatives(examples: DataFrame) -> DataFrame:
    """Pair each `row` and `text` with its bucket representatives' `first_text`, except self-pairs."""
    # Dissimilar texts may be the representatives of all of a duplicate group's LSH buckets.
    # Two more selective buckets let those duplicates still be paired with each other.
    buckets = concat("buckets", array(xxhash64("buckets"), "fingerprint"))
    entries = examples.select(
        "label", "fingerprint", "row", explode(buckets).alias("bucket")
    )
    entries = entries.select(
        "fingerprint", "row", xxhash64("label", "bucket").alias("bucket")
    )
    representative = F.min(struct("fingerprint", "row"))["row"].alias("first")
    bucket_reps = (
        entries.groupBy("bucket")
        .agg(representative, count("*").alias("size"))
        .filter("size > 1")
    )
    members = (
        Lookup(bucket_reps.drop("size"), "bucket")
        .join(entries, "inner")
        .filter("row != first")
    )
    candidates = Lookup(
        members.groupBy("row").agg(collect_set("first").alias("firsts")), "row"
    )

    rep_id_col = explode("firsts").alias("first")
    rep_ids = candidates.rows.select(rep_id_col)
    rep_texts = Lookup(rep_ids.distinct(), "first").join_sparse(
        examples.selectExpr("row AS first", "text AS first_text"), "left_semi"
    )
    texts = candidates.join_sparse(examples.select("row", "text"), "inner")
    pairs = Lookup(rep_texts, "first").join(
        texts.select("row", "text", rep_id_col), "inner", rep_ids
    )
    return pairs.select("row", "text", "first_text")


def _find_marker_terms(examples: DataFrame) -> dict[str, float]:
    """Find words and stems significantly overrepresented in toxic texts, weighted by precision."""
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial_counts = map_texts(
        examples.select("label", "text"),
        _count_document_frequencies,
        "word STRING, toxic BIGINT, clean BIGINT",
    )
    word_counts, (toxic_total, clean_total, vocab_size) = materialize_with_metric(
        partial_counts.groupBy("word").agg(*sum_exprs), struct(*sum_exprs, count("*"))
    )
    stems = [
        when(F.length("word") >= length, concat(F.left("word", lit(length)), lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", explode(array("word", *stems))).dropna(
        subset="term"
    )

    base_rate = ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2)
    clean_llr = -math.log(1 + base_rate * (_MARKER_ODDS - 1))
    llr = col("toxic") * (clean_llr + math.log(_MARKER_ODDS)) + col("clean") * clean_llr
    # This log-likelihood ratio (LLR) threshold allows about one false positive in the vocabulary.
    markers = (
        terms.groupBy("term").agg(*sum_exprs).filter(llr > math.log(vocab_size + 1))
    )
    scored_terms = markers.select(
        -llr, "term", expr("toxic / (toxic + clean + 1)")
    ).collect()
    return {term: weight for _, term, weight in sorted(scored_terms)}


def _normalize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        texts = pa.array(
            [fold(text) for text in batch["text"].to_pylist()], pa.string()
        )
        hashes, offsets = hash_ngrams(texts, _DEDUP_NGRAM_SIZE)
        bucket_keys = _DEDUP_BANDING.keys(hashes, offsets).ravel()
        yield pa.record_batch(
            {
                "label": batch["label"],
                "text": texts,
                "fingerprint": np.add.reduceat(hashes, offsets[:-1]).view(np.int64),
                "buckets": to_list_array(
                    bucket_keys, _DEDUP_BANDING.bands * np.arange(len(offsets))
                ),
            }
        )


def _verify_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_duplicate = []
        for left, right in zip(
            _build_ngram_sets(batch["text"]), _build_ngram_sets(batch["first_text"])
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            is_duplicate.append(
                overlap / (len(left) + len(right) - overlap)
                >= _DEDUP_SIMILARITY_THRESHOLD
            )
        yield batch.select(["row"]).filter(pa.array(is_duplicate, pa.bool_()))


def _build_ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    encoded = texts.dictionary_encode()
    hashes, offsets = hash_ngrams(encoded.dictionary, _DEDUP_NGRAM_SIZE)
    ngram_sets = [
        np.unique(hashes[start:stop]) for start, stop in itertools.pairwise(offsets)
    ]
    return [ngram_sets[index] for index in encoded.indices.to_pylist()]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each word, per batch."""
    for batch in rebatch_by_text_bytes(batches, 2 * BATCH_BYTES):
        tokens = TokenizedTexts(batch["text"])
        doc_word_keys = factorize(
            offsets_to_doc_indices(tokens.offsets) << 32 | tokens.ids
        )[1]
        word_label_keys = (
            2 * (doc_word_keys & 0xFFFFFFFF)
            + batch["label"].to_numpy()[doc_word_keys >> 32]
        )
        clean, toxic = (
            np.bincount(word_label_keys, minlength=2 * len(tokens.vocabulary))
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {"word": tokens.vocabulary, "toxic": toxic, "clean": clean}
        )


def _fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression's intercept and slope by Newton's method with step halving."""
    design = np.column_stack([np.ones_like(x), x])
    coefs = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design @ candidate) - y * (design @ candidate)
        )

    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (weights * (y - probs)))[0]
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    return coefs.tolist()
