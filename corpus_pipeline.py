"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
but the last returns rows of its input and preserves all columns, regardless of their names. Each
stage's operator documents how it handles nulls, empty or very long texts, ties and duplicate rows.
All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm.corpus import read_documents
from chartloom.llm.exact_dedup import drop_exact_duplicates
from chartloom.llm.jaccard_join import JaccardJoin
from chartloom.llm.mixing import CorpusMixer
from chartloom.llm.packing import pack_sequences
from chartloom.llm.queries import (
    THRESHOLD,
    build_cyclic_mix_config,
    train_toxicity_model,
)
from chartloom.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Keep null and empty texts."""
    return train_toxicity_model(spark, sf_dir).harmless(docs, THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the highest id. Null and empty texts count as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates, choosing the lowest id."""
    return JaccardJoin(docs).one_per_class()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's weight. Drop empty texts."""
    mixer = CorpusMixer(docs)
    return mixer.documents(build_cyclic_mix_config(mixer))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences. Copies of the same document never share a sequence."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
