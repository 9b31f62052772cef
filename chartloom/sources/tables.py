"""Parquet tables with atomic full overwrites.

Each table folder has two subfolders, or sides: `a` and `b`. A full overwrite writes to the inactive
side and commits by adding a manifest, a small file containing the schema. This lets a table be
rebuilt from its own data, keeps the previous version readable during the write, and makes adding a
column a metadata-only change. Jobs can append, add columns and overwrite different partitions
concurrently: each commits its own manifest, and their schemas are merged on read.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    count_distinct,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructField, StructType

from chartloom.functions.names import quoted
from chartloom.sources.files import Folder, escape_glob

# Minimum average number of rows per file, not counting the first file of each partition.
_ROWS_PER_FILE = 10_000

# IDs make up most of a table. Zstandard nearly halves their size; Snappy doesn't compress them.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
_DEFAULT_CODEC = "zstd"

# By default, Parquet falls back to plain encoding once a column's dictionary reaches 1 MB (about
# 26,000 IDs), so large loads would use more storage per row than small ones.
_DICTIONARY_BYTES = 16 << 20


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


@dataclasses.dataclass(frozen=True)
class _Manifest:
    version: int
    side: str
    schema: dict[str, Any]
    notes: dict[str, Any]


class Table:
    """A Parquet table at a path, optionally partitioned. Writes return the written row count."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        return self._find_manifest() is not None

    def schema(self) -> StructType:
        return StructType.fromJson(self._manifest().schema)

    def notes(self) -> dict[str, Any]:
        """Return the metadata saved by the last `replace`, or `{}` if the table doesn't exist."""
        manifest = self._find_manifest()
        return manifest.notes if manifest else {}

    def location(self) -> str:
        """Return the path of the plain Parquet folder that holds the current data."""
        return f"{self.path}/{self._manifest().side}"

    def read(self) -> DataFrame:
        manifest = self._manifest()
        schema = StructType.fromJson(manifest.schema)
        df = self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{manifest.side}")
        )
        return df.select(*map(quoted, schema.names)) if self.partition_by else df

    def partitions(self) -> dict[str, str]:
        """Map each value of the first partition column to its path, without scanning data."""
        return (
            self._values_in(self.location(), self.partition_by[0])
            if self.exists()
            else {}
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files. Large partitions are still split."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def gathered_if_scattered(self, df: DataFrame) -> DataFrame:
        """Rebalance only if writing would create too many small files. The check scans `df`."""
        if not self.partition_by:
            return df
        counts_df = df.groupBy(spark_partition_id(), *self.partition_by).count()
        extra_files = count("*") - count_distinct(struct(*self.partition_by))
        (is_fragmented,) = counts_df.select(
            extra_files * _ROWS_PER_FILE > F.sum("count")
        ).first()
        return self.gathered(df) if is_fragmented else df

    def replace(self, df: DataFrame, metadata: Mapping[str, Any] | None = None) -> int:
        """Atomically overwrite the table's data and metadata."""
        current = self._find_manifest()
        # Keep side `a` of a new table empty in case this write fails and an append follows.
        side = "a" if current and current.side == "b" else "b"
        metrics = self._write(df, f"{self.path}/{side}", "static")
        version = current.version + 1 if current else 1
        self._commit(
            _Manifest(version, side, df.schema.jsonValue(), dict(metadata or {}))
        )
        return metrics["rows"]

    def forget_earlier(self) -> None:
        """Purge the previous version's data from the inactive side."""
        inactive_side = "b" if self._manifest().side == "a" else "a"
        self._write(self.read().limit(0), f"{self.path}/{inactive_side}", "static")

    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table or columns as needed. Existing files are unchanged."""
        self.add_columns(df.schema)
        with Folder(self.spark, self.location()).staged_additions() as staging_path:
            return self._write(df, staging_path, "static")["rows"]

    def replace_partitions(self, df: DataFrame, values: Collection[str]) -> int:
        """Overwrite the given partitions with `df`. The write is idempotent."""
        self.add_columns(df.schema)
        metrics = self._write(df, self.location(), "dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        written_partitions = set(map(tuple, metrics["partitions"]))
        for value, path in self.partitions().items():
            for partition, leaf_path in (
                self._leaves((value,), path) if value in values else ()
            ):
                if partition not in written_partitions:
                    df.drop(*self.partition_by).limit(0).write.mode(
                        "overwrite"
                    ).parquet(leaf_path)
        return metrics["rows"]

    def add_columns(self, fields: Iterable[StructField]) -> list[str]:
        """Add any missing columns and return their names, creating the table if needed.

        The new columns are null for existing rows.
        """
        current = self._find_manifest() or _Manifest(
            0, "a", StructType().jsonValue(), {}
        )
        existing_names = set(StructType.fromJson(current.schema).names)
        new_fields = StructType(
            [field for field in fields if field.name not in existing_names]
        )
        if new_fields:
            version = current.version + 1
            schema = new_fields.jsonValue()
            self._commit(dataclasses.replace(current, version=version, schema=schema))
        return new_fields.names

    def _values_in(self, path: str, column: str) -> dict[str, str]:
        return {
            unquote(name.removeprefix(f"{column}=")): f"{path}/{name}"
            for name in Folder(self.spark, path).subfolders()
            if name.startswith(f"{column}=")
        }

    def _leaves(
        self, values: tuple[str, ...], path: str
    ) -> Iterator[tuple[tuple, str]]:
        """Yield the partition values and path of each leaf partition under `path`."""
        if len(values) == len(self.partition_by):
            yield values, path
        else:
            for value, child_path in self._values_in(
                path, self.partition_by[len(values)]
            ).items():
                yield from self._leaves((*values, value), child_path)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> dict[str, Any]:
        metrics = [count("*").alias("rows")]
        if overwrite_mode == "dynamic":
            metrics.append(collect_set(array(*self.partition_by)).alias("partitions"))
        observation = Observation()
        writer = df.observe(observation, *metrics).write.partitionBy(*self.partition_by)
        writer = writer.options(
            partitionOverwriteMode=overwrite_mode, **self._file_options()
        )
        writer.mode("overwrite").parquet(path)
        return observation.get

    def _file_options(self) -> dict[str, Any]:
        options = {"compression": self.spark.conf.get(CODEC_SETTING, _DEFAULT_CODEC)}
        # Skip partitioned tables: a task has many files open, each with its dictionaries in memory.
        if not self.partition_by:
            options["parquet.dictionary.page.size"] = _DICTIONARY_BYTES
        return options

    def _commit(self, manifest: _Manifest) -> None:
        Folder(self.spark, f"{self.path}/{manifest.side}").add_text(
            f"_manifest-{manifest.version:012}-{uuid.uuid4().hex}.json",
            json.dumps(dataclasses.asdict(manifest)),
        )

    def _find_manifest(self) -> _Manifest | None:
        """Return the latest manifest, if any, merging the schemas of all manifests on its side."""
        folder = Folder(self.spark, self.path)
        manifest_paths = sorted(
            folder.matching("[ab]/_manifest-*.json"), key=lambda path: path[2:]
        )
        if not manifest_paths:
            return None
        fields = {}
        for path in manifest_paths:
            if path[0] == manifest_paths[-1][0]:
                latest = _Manifest(**json.loads(folder.read_text(path)))
                for field in latest.schema["fields"]:
                    fields.setdefault(field["name"], field)
        return dataclasses.replace(
            latest, schema=latest.schema | {"fields": [*fields.values()]}
        )

    def _manifest(self) -> _Manifest:
        manifest = self._find_manifest()
        if manifest is None:
            raise MissingTableError(f"no table at {self.path}")
        return manifest
