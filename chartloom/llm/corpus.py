"""Document and label readers, and column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from chartloom.operators.lookup import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased to `label`, from the labels table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def words(value: Column) -> Column:
    return regexp_extract_all(value, lit(WORD_PATTERN), 0)


def word_count(value: Column) -> Column:
    return regexp_count(value, lit(WORD_PATTERN)).cast("bigint")


def lower_ascii(value: Column) -> Column:
    """Lowercase only A-Z, using the equivalent but much faster `lower` for pure ASCII text."""
    is_ascii = octet_length(value) == length(value)
    translated = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(value)).otherwise(translated)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` deterministically hashes to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow`, setting a small batch size unless the session already configures one.

    Spark defaults to 10,000 rows per batch, and both the JVM and Python hold several off-heap
    copies of each batch.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * BATCH_BYTES)
    return df.mapInArrow(func, schema)


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join a binary `label` on `doc_id`, taking the maximum if an id has several labels."""
    binary_labels = labels.select(
        doc_id(), (col("label").cast("int") > 0).cast("int").alias("label")
    )
    labels_by_id = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return Lookup(labels_by_id, "doc_id").join_sparse(df, "inner")
