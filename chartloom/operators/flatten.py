"""Flatten nested resources into wide rows, inferring the columns from the data.

Each path through nested objects to a scalar, null or array becomes a column, named by joining its
lowercased keys with `_`. Arrays are kept as JSON strings, empty objects produce no column, and a
field that is a scalar in some records and an object in others produces columns for both.
"""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import BooleanType, DataType, IntegralType, StringType

from chartloom.functions.documents import JsonPath, is_oversized, extract_full_value
from chartloom.operators.resources import DOCUMENT

# Flattened columns that are never stored: narrative, extensions and record identifiers.
DROPPED_COLUMNS = ("extension", "identifier", "text_status", "text_div")

# A batch with more fields than this uses data values as keys and is too wide for any table.
MAX_COLUMNS = 5_000
_DEFAULT_DEPTH = 4


@dataclasses.dataclass(frozen=True)
class FlatColumn:
    """A flattened column. Several paths share a name if they differ only in case or separators."""

    resource_type: str
    name: str
    paths: Sequence[Sequence[str]]
    kind: str
    filled_objects: int
    batches: int
    in_oversized_object: bool

    def value(self, data_type: DataType) -> Column:
        """Extract the column's value from a `with_document` row, or null on a type mismatch."""
        values = [_leaf_value(DOCUMENT.at(*path), data_type) for path in self.paths]
        return (
            self._in_full(values)
            if isinstance(data_type, StringType)
            else coalesce(*values)
        )

    def json_value(self) -> Column:
        """Extract the column's value as JSON text, with string values quoted."""
        json_paths = [DOCUMENT.at(*path) for path in self.paths]
        values = [
            when(~json_path.is_object(), json_path.json()) for json_path in json_paths
        ]
        return self._in_full(values, quote_strings=True)

    def _in_full(self, values: Sequence[Column], quote_strings: bool = False) -> Column:
        """Coalesce the paths' values, re-extracting possibly truncated ones from the raw JSON."""

        def restore_full_value(path: Sequence[str], value: Column) -> Column:
            full_value = extract_full_value("resource_json", path)
            if quote_strings:
                quoted = btrim(to_json(array(full_value)), lit("[]"))
                full_value = when(
                    DOCUMENT.at(*path).string().isNull(), full_value
                ).otherwise(quoted)
            return when(
                is_oversized("resource_json") & value.isNotNull(), full_value
            ).otherwise(value)

        if self.in_oversized_object:
            values = list(map(restore_full_value, self.paths, values))
        return coalesce(*values)


class ColumnDiscoveryResult(NamedTuple):
    """The discovered columns and the batches that exceed the column limit."""

    columns: list[FlatColumn]
    overflowing_batches: list[str]


def discover_columns(
    objects_df: DataFrame, known_names: Collection[str] = ()
) -> ColumnDiscoveryResult:
    """Discover all columns, however rare or deep, in readable landed objects from `with_document`.

    The limit applies per batch: one with over `MAX_COLUMNS` fields contributes only `known_names`.
    """
    readable_df = objects_df.filter("readable")
    depth = _DEFAULT_DEPTH
    path_stats, overflowing_batches = _describe_paths(readable_df, depth, known_names)
    while any(leaf.goes_deeper for leaf in path_stats):
        depth *= 2
        path_stats, overflowing_batches = _describe_paths(
            readable_df, depth, known_names
        )

    leaves_by_name: dict[tuple[str, str], list[Row]] = defaultdict(list)
    for leaf in path_stats:
        leaves_by_name[
            leaf.resource_type, "_".join(leaf.path).replace(".", "_").lower()
        ].append(leaf)
    columns = [
        FlatColumn(
            resource_type,
            name,
            paths=sorted(leaf.path for leaf in leaves),
            kind="json" if any(leaf.has_array for leaf in leaves) else "scalar",
            filled_objects=sum(leaf.filled for leaf in leaves),
            batches=len({batch for leaf in leaves for batch in leaf.batches}),
            in_oversized_object=any(leaf.oversized for leaf in leaves),
        )
        for (resource_type, name), leaves in sorted(leaves_by_name.items())
        if name not in DROPPED_COLUMNS
    ]
    return ColumnDiscoveryResult(
        _recount_multi_path_columns(readable_df, columns), overflowing_batches
    )


def _leaves(objects_df: DataFrame, max_depth: int) -> DataFrame:
    """Return one row, with its `path`, per non-object value and per object at `max_depth`."""
    metadata_columns = ["resource_type", "batch_name", "oversized"]
    flagged_df = objects_df.withColumn("oversized", is_oversized("resource_json"))
    top_level_df = flagged_df.select(
        *metadata_columns, explode(DOCUMENT.members()).alias("key", "value")
    )
    leaves_df = top_level_df.select(
        *metadata_columns, array("key").alias("path"), "value"
    )
    value = JsonPath("value")
    for _ in range(max_depth - 1):
        leaves_df = (
            leaves_df.select("*", explode_outer(value.members()).alias("key", "member"))
            .filter(isnotnull("key") | ~value.is_object())
            .selectExpr(
                *metadata_columns,
                "if(key IS NULL, path, concat(path, array(key))) AS path",
                "coalesce(member, value) AS value",
            )
        )
    return leaves_df


def _describe_paths(
    objects_df: DataFrame, max_depth: int, known_names: Collection[str]
) -> tuple[list[Row], list[str]]:
    """Collect statistics for each path and the names of batches that exceed `MAX_COLUMNS`."""
    value = JsonPath("value")
    batch_stats_df = (
        _leaves(objects_df, max_depth)
        .groupBy("resource_type", "path", "batch_name")
        .agg(
            count_if(~is_variant_null("value")).alias("filled"),
            bool_or(value.length().isNotNull()).alias("has_array"),
            bool_or(value.is_object()).alias("goes_deeper"),
            bool_or("oversized").alias("oversized"),
        )
    )
    path_stats = _aggregate_across_batches(batch_stats_df).take(MAX_COLUMNS + 1)
    if len(path_stats) <= MAX_COLUMNS:
        return path_stats, []
    field_counts = batch_stats_df.groupBy("batch_name").count().collect()
    overflowing_batches = sorted(
        batch for batch, count in field_counts if count > MAX_COLUMNS
    )
    column_name = lower(translate(array_join("path", "_"), ".", "_"))
    known_prefixes = {
        name[:i] for name in known_names for i, char in enumerate(name) if char == "_"
    }
    is_known = column_name.isin(*known_names) | col("goes_deeper") & column_name.isin(
        *known_prefixes
    )
    filtered_df = batch_stats_df.filter(
        ~col("batch_name").isin(overflowing_batches) | is_known
    )
    return _aggregate_across_batches(filtered_df).collect(), overflowing_batches


def _aggregate_across_batches(batch_stats_df: DataFrame) -> DataFrame:
    return batch_stats_df.groupBy("resource_type", "path").agg(
        F.sum("filled").alias("filled"),
        *[
            bool_or(flag).alias(flag)
            for flag in ("has_array", "goes_deeper", "oversized")
        ],
        collect_list("batch_name").alias("batches"),
    )


def _recount_multi_path_columns(
    objects_df: DataFrame, columns: list[FlatColumn]
) -> list[FlatColumn]:
    """Recompute non-null counts of multi-path columns, as one object may populate several paths."""

    def is_populated(column: FlatColumn) -> Column:
        matches_resource_type = col("resource_type") == column.resource_type
        return matches_resource_type & column.value(StringType()).isNotNull()

    count_exprs = [
        count_if(is_populated(column)).alias(str(index))
        for index, column in enumerate(columns)
        if len(column.paths) > 1
    ]
    counts = objects_df.agg(*count_exprs).first().asDict() if count_exprs else {}
    return [
        dataclasses.replace(
            column, filled_objects=counts.get(str(index), column.filled_objects)
        )
        for index, column in enumerate(columns)
    ]


def _leaf_value(json_path: JsonPath, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return json_path.boolean()
    if isinstance(data_type, IntegralType):
        return json_path.integer(data_type.simpleString())
    return when(~json_path.is_object(), json_path.cast(data_type.simpleString()))
