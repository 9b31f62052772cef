"""Spark session settings."""

from __future__ import annotations

import contextlib
import functools
import math
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Required for correctness, so these are applied to every session passed to the library.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These reduce disk I/O. They are applied to every session that has not already set them.
DEFAULT_SETTINGS = {
    # Avoids a sort, and a possible spill, in tasks that write to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# These only affect performance. A deployment's own values take precedence.
SUGGESTED_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Spark's VARIANT type decodes text with the JVM's default charset. Before Java 18 that follows the
# locale, which is plain ASCII in many containers.
_UTF8_REQUIRED_MESSAGE = (
    "Spark's JVMs do not default to UTF-8, so names outside ASCII would be garbled; add "
    "-Dfile.encoding=UTF-8 to spark.driver.extraJavaOptions and spark.executor.extraJavaOptions"
)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to a session and verify UTF-8 decoding."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if not _keeps_accents(spark):
        raise RuntimeError(_UTF8_REQUIRED_MESSAGE)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the library's jobs. Under spark-submit, leave `master` unset."""
    builder = (
        SparkSession.builder.appName("chartloom")
        .config("spark.ui.enabled", "false")
        .config("spark.executorEnv.LC_CTYPE", "C.UTF-8")
        # Capturing the Python call site adds milliseconds to every column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SUGGESTED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return configure_session(spark)


@functools.cache
def _keeps_accents(spark: SparkSession) -> bool:
    """Return whether a non-ASCII JSON string round-trips unchanged on an executor."""
    parsed_df = spark.range(0, 1, 1, 1).selectExpr(
        """string(parse_json('"é' || id || '"'))"""
    )
    return parsed_df.first()[0] == "é0"


@contextlib.contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the session has not already set."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a join whose other side is replicated to every bucket.

    More buckets reduce the per-task load of a hot key but increase replication, so the total cost
    is lowest near the square root of the number of shuffle partitions.
    """
    return math.ceil(2 * math.sqrt(get_shuffle_partitions(spark)))
