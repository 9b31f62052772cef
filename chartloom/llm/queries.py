"""Queries that run each operator on all documents in a data directory, with production settings.

The directory contains `documents.parquet` and `labels.parquet` (`doc_id`, `quality`, `toxic`).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, sha2, size

from chartloom.llm.corpus import in_fold, read_documents, read_labels, text, word_count
from chartloom.llm.exact_dedup import mark_exact_duplicates
from chartloom.llm.jaccard_join import JaccardJoin
from chartloom.llm.language_model import score_texts
from chartloom.llm.mixing import CorpusMixer, MixConfig
from chartloom.llm.packing import pack_sequences
from chartloom.llm.quality_classifier import QualityClassifier, extract_quality_features
from chartloom.llm.quality_rules import clean_lines
from chartloom.llm.substring_dedup import remove_seen_passages
from chartloom.llm.suffix_dedup import remove_repeated_strings
from chartloom.llm.toxicity import ToxicityModel
from chartloom.sources.scratch import materialize

# Decision threshold: classifiers predict label 1 for scores at or above this value.
THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix the same size as the corpus."""
    mixer = CorpusMixer(read_documents(spark, data_dir))
    return mixer.selection(build_cyclic_mix_config(mixer))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    scores_df = train_toxicity_model(spark, data_dir).scores(
        read_documents(spark, data_dir)
    )
    return _select_predictions(scores_df, _is_toxicity_holdout())


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    return remove_repeated_strings(read_documents(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under byte and word models trained on 90% of the documents."""
    return score_texts(read_documents(spark, data_dir), held_out=in_fold(0, 10))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    features_df = materialize(extract_quality_features(read_documents(spark, data_dir)))
    held_out = in_fold(0, 5)
    labels_df = read_labels(spark, data_dir, "quality").filter(~held_out)
    return _select_predictions(
        QualityClassifier.fit(features_df, labels_df).scores(features_df), held_out
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line cleaning."""
    return clean_lines(read_documents(spark, data_dir)).drop("clean_text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def seen_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and return per-document statistics."""
    return remove_seen_passages(read_documents(spark, data_dir), window=50).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word training sequences and return each chunk's position.

    A sequence holds at most one chunk from each case-insensitive near-duplicate cluster.
    """
    docs = read_documents(spark, data_dir).withColumns(
        {"tokens": word_count(text()), "text": lower(text())}
    )
    clustered_df = JaccardJoin(docs).with_class_key("doc_id", "source", "tokens")
    return pack_sequences(clustered_df, tokens=col("tokens"), cluster=col("class_key"))


def build_cyclic_mix_config(mixer: CorpusMixer) -> MixConfig:
    """Build a mix config that assigns the repeating weights 1, 2, 3 to the sources in order."""
    return MixConfig(dict(zip(mixer.source_sizes, itertools.cycle([1, 2, 3]))))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    labels_df = read_labels(spark, data_dir, "toxic").filter(~_is_toxicity_holdout())
    return ToxicityModel.fit(read_documents(spark, data_dir), labels_df)


def _is_toxicity_holdout() -> Column:
    return in_fold(2, 4)


def _select_predictions(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
