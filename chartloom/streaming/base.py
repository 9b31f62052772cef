"""Base classes for streams: checkpoint locations, query startup and exactly-once output."""

from __future__ import annotations

import abc
import logging
from collections.abc import Callable
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartloom.session import is_local, settings_applied, get_shuffle_partitions
from chartloom.sources.files import Folder, escape_glob
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.feeds import FolderFeed

logger = logging.getLogger(__name__)

_SETTINGS = {
    # Merge session windows before the shuffle so that a large batch doesn't end up in one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # State grows with the patient count, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On `file:` paths, Spark's default rename implementation spawns several processes per state file.
# Spark's checksums are also redundant there, since Hadoop already keeps one for each file.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Stream(abc.ABC):
    """A streaming job that checkpoints to the warehouse and resumes from there on restart.

    Attributes:
        name: Name of the stream's folder.
        feed_table: Source table whose rows the input feed provides.
    """

    name: ClassVar[str]
    feed_table: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = warehouse.stream_folder(self.name)

    def start(
        self, feed_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""
        writer = self.writer(feed_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        trigger = {"availableNow": True}
        if interval:
            trigger = {
                "processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"
            }
        # A streaming query retains the session config it was started with.
        with settings_applied(self.warehouse.spark, self._settings()):
            return writer.trigger(**trigger).start()

    def follow(
        self,
        feed_df: DataFrame,
        interval: timedelta | None = None,
        poll: Callable[[], None] = lambda: None,
    ) -> int:
        """Run the query until it terminates. Log and return the number of late rows dropped."""
        query = self.start(feed_df, interval)
        dropped_by_batch = {}
        while True:
            terminated = query.awaitTermination(
                interval.total_seconds() if interval else 1
            )
            for progress in query.recentProgress:
                late_count = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if late_count and progress.batchId not in dropped_by_batch:
                    dropped_by_batch[progress.batchId] = late_count
                    logger.warning(
                        "%s: %d rows came later than it allows", self.name, late_count
                    )
            if terminated:
                return sum(dropped_by_batch.values())
            if interval:
                poll()

    def follow_folders(self, root: str, interval: timedelta | None = None) -> int:
        """Run `follow` on bundle files arriving in the batch folders under `root`."""
        if self.feed_table != "bundle_files":
            raise ValueError(
                f"the stream {self.name} needs a feed of {self.feed_table}"
            )
        feed = FolderFeed(self.warehouse.spark, root, f"{self.folder}/arrivals")
        feed.poll()
        return self.follow(feed.files(), interval, feed.poll)

    @abc.abstractmethod
    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build the stream's transformations and configure its sink."""

    @abc.abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def _settings(self) -> dict[str, str]:
        spark = self.warehouse.spark
        is_mounted = Folder(spark, self.folder).path.startswith("file:")
        # The state partition count can't change later, so leave headroom for a cluster to scale.
        cores = spark.sparkContext.defaultParallelism
        num_partitions = (
            cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        return (
            _SETTINGS
            | shuffle_settings
            | (_MOUNTED_FOLDER_SETTINGS if is_mounted else {})
        )


class AppendingStream(Stream):
    """An append-only stream. Spark's file sink writes each row exactly once."""

    schema: ClassVar[str]
    partition_by: ClassVar[tuple[str, ...]] = ()

    @abc.abstractmethod
    def results(self, feed_df: DataFrame) -> DataFrame:
        """Transform the input feed into the rows to append."""

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        writer = (
            self.results(feed_df)
            .writeStream.format("parquet")
            .partitionBy(*self.partition_by)
        )
        return writer.option("path", f"{self.folder}/rows")

    def read(self) -> DataFrame:
        spark = self.warehouse.spark
        path = f"{self.folder}/rows"
        if not Folder(spark, path).exists():
            return create_small_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(escape_glob(path))
