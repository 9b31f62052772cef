"""Input sources for provider-delivered bundle files, organized as one folder per batch."""

from __future__ import annotations

import abc
import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    greatest,
    timestamp_micros,
)

from chartloom.functions.times import from_instant
from chartloom.sources import file_tasks
from chartloom.sources.files import Folder
from chartloom.sources.scratch import materialize_with_metric, create_small_dataframe

# Pickle the task functions by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(file_tasks)

# Composite key of a file version. A file redelivered under the same name counts as new.
FILE_VERSION = ["file_path", "batch_name", "modified_at"]

_FILES_PER_TASK = 4_000
_BYTES_PER_TASK = 128 << 20


class Delivery(NamedTuple):
    """The `FILE_VERSION` keys of a set of files, and their rows in the `bundle_files` schema."""

    versions: DataFrame
    files: DataFrame


class Inbox(abc.ABC):
    """Base class for sources that list batches and read their files."""

    @abc.abstractmethod
    def batches(self) -> list[str]:
        """Return all batch names, sorted."""

    @abc.abstractmethod
    def delivery(
        self, batches: Sequence[str], known: DataFrame | None = None
    ) -> Delivery:
        """Read only the files in the given batches whose versions are not in `known`."""

    def files(self, batches: Sequence[str]) -> DataFrame:
        return self.delivery(batches).files


class FolderInbox(Inbox):
    """Inbox of batch folders under a root. Each file is one JSON document, regardless of its name.

    Listing and reading run on the executors. An unreadable file gets an error message as its
    content and is therefore treated as malformed. Modification times are in UTC.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def batches(self) -> list[str]:
        return self._root.subfolders()

    def delivery(
        self, batches: Sequence[str], known: DataFrame | None = None
    ) -> Delivery:
        listing_df = create_small_dataframe(
            self._spark, zip(batches), "batch_name STRING"
        ).mapInArrow(
            functools.partial(file_tasks.list_files, root=self._root.path),
            "file_path STRING, batch_name STRING, micros BIGINT, bytes BIGINT",
        )
        files_df = listing_df.withColumn(
            "modified_at", from_instant(timestamp_micros("micros"))
        )
        tasks_needed = greatest(
            count("*") / _FILES_PER_TASK, F.sum("bytes") / _BYTES_PER_TASK
        )
        new_files_df, num_tasks = materialize_with_metric(
            _exclude_known_files(files_df, known), ceil(tasks_needed)
        )
        versions_df = new_files_df.select(*FILE_VERSION)
        num_tasks = max(num_tasks, self._spark.sparkContext.defaultParallelism)
        return Delivery(
            versions_df, self.read(versions_df.repartition(num_tasks, "file_path"))
        )

    def read(self, versions_df: DataFrame) -> DataFrame:
        """Read the files listed in a batch or streaming DataFrame of file versions."""
        contents_df = versions_df.mapInArrow(
            functools.partial(file_tasks.read_files, root=self._root.path),
            f"{versions_df.schema.toDDL()}, content BINARY",
        )
        return contents_df.select(
            *FILE_VERSION, col("content").cast("string").alias("bundle_json")
        )


def read_object_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing zone laid out as `BATCH/TYPE/ID.json` into the `landed_objects` schema."""
    inbox = FolderInbox(spark, root)
    return inbox.files(inbox.batches()).selectExpr(
        "file_path AS object_path",
        "batch_name",
        "split_part(file_path, '/', 2) AS resource_type",
        "modified_at AS landed_at",
        "bundle_json AS resource_json",
    )


class PackedInbox(Inbox):
    """Inbox backed by a table of bundle files, for deliveries with too many files to list."""

    def __init__(self, bundle_files: DataFrame):
        self._files = bundle_files

    def batches(self) -> list[str]:
        rows = self._files.select("batch_name").distinct().collect()
        return sorted(row.batch_name for row in rows)

    def delivery(
        self, batches: Sequence[str], known: DataFrame | None = None
    ) -> Delivery:
        files_df = self._files.filter(col("batch_name").isin(list(batches)))
        if known is None:
            return Delivery(files_df.select(*FILE_VERSION), files_df)
        versions_df, batches = materialize_with_metric(
            _exclude_known_files(files_df.select(*FILE_VERSION), known),
            collect_set("batch_name"),
        )
        return Delivery(
            versions_df,
            self.files(batches).join(versions_df, FILE_VERSION, "left_semi"),
        )


def _exclude_known_files(files_df: DataFrame, known: DataFrame | None) -> DataFrame:
    return (
        files_df if known is None else files_df.join(known, FILE_VERSION, "left_anti")
    )
