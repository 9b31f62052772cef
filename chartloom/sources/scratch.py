"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
import weakref
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.session import is_local
from chartloom.sources.files import Folder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are kept until the run ends."""
    return f"{_get_run_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _get_run_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).new_temporary_child("chartloom")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    Unlike caching, this truncates the lineage and survives executor loss. Unlike `checkpoint()`,
    it gives downstream joins accurate size statistics and column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(escape_glob(path))
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Free the storage used by a `materialize` result. It must not be read afterwards."""
    Folder(
        materialized_df.sparkSession, _materialized_paths.pop(materialized_df)
    ).discard()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    return materialize_with_metric(df, count("*"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of job state via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
