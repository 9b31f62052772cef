"""Streaming file sources (feeds): directories read as streams with an explicit schema."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, isnotnull, struct, when
from pyspark.sql.types import StructType

from chartloom.functions.times import to_instant
from chartloom.session import configure_session, get_shuffle_partitions
from chartloom.sources.files import escape_glob
from chartloom.sources.inbox import FolderInbox
from chartloom.sources.schemas import SOURCE_SCHEMAS
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.tables import Table

# Event-time column for each feed table.
EVENT_TIMES = {"bundle_files": "modified_at", "landed_objects": "landed_at"}

# Approximate input size per micro-batch, so that a backlog is processed in bounded steps.
DEFAULT_MICRO_BATCH_BYTES = 64 << 30

# By default Spark ignores a file whose modification time is over a week behind the newest.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_VERSION_SCHEMA = "file_path STRING, batch_name STRING, modified_at TIMESTAMP_NTZ"


def read_packed_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    micro_batch_bytes: int = DEFAULT_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `folder` using the schema of the given source table."""
    reader = configure_session(spark).readStream.options(
        maxBytesPerTrigger=micro_batch_bytes, **_NO_FILE_AGE_LIMIT
    )
    return reader.schema(SOURCE_SCHEMAS[table_name]).parquet(escape_glob(folder))


class FolderFeed:
    """Streams every bundle file in the batch folders, regardless of name, size or age.

    Spark's file source would skip some of these files. Instead, `poll` lists the folders and
    appends new paths to a manifest table in `folder`. The stream reads that table and loads the
    files it lists.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self._spark = configure_session(spark)
        self._inbox = FolderInbox(spark, root)
        self._arrived = Table(spark, folder)
        self._arrived.add_columns(StructType.fromDDL(_VERSION_SCHEMA))

    def poll(self) -> None:
        new_versions = self._inbox.delivery(
            self._inbox.batches(), known=self._arrived.read()
        ).versions
        if not new_versions.isEmpty():
            self._arrived.append(new_versions)

    def files(self) -> DataFrame:
        reader = self._spark.readStream.options(**_NO_FILE_AGE_LIMIT).schema(
            _VERSION_SCHEMA
        )
        versions = reader.parquet(escape_glob(self._arrived.location()))
        return self._inbox.read(
            versions.repartition(get_shuffle_partitions(self._spark), "file_path")
        )


def send_heartbeat(
    spark: SparkSession, folder: str, table_name: str, now: datetime
) -> None:
    """Append a heartbeat to an idle Parquet feed to advance watermarks and emit pending results.

    A heartbeat row has an event time and a null batch name. It never appears in the output.
    """
    heartbeat = create_small_dataframe(
        spark, [(now,)], f"{EVENT_TIMES[table_name]} TIMESTAMP_NTZ"
    )
    heartbeat.write.mode("append").parquet(folder)


def with_event_time_watermark(
    feed: DataFrame, time_column: str, lateness: timedelta
) -> DataFrame:
    """Add a watermarked `event_time` that allows delays up to and including `lateness`.

    Heartbeats are dropped with a generator rather than a filter. Spark would push a filter, or one
    inferred from a join, below the watermark, and the heartbeats would then never advance it.
    """
    delay = f"{int(lateness.total_seconds()) + 1} seconds"
    events = feed.withColumn("event_time", to_instant(time_column))
    events = events.withWatermark("event_time", delay)
    payload = when(isnotnull("batch_name"), array(struct(*feed.columns)))
    return events.select("event_time", inline(payload))
