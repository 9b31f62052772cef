"""Extract resources from bundle files. Nothing here shuffles, so it suits batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    from_json,
    isnotnull,
    posexplode,
    posexplode_outer,
    when,
)

from chartloom.functions.documents import (
    UNLIMITED_STRING_OPTIONS,
    JsonPath,
    is_single_json_object,
    parse_framed,
)
from chartloom.operators.projection import select_once
from chartloom.sources.schemas import INGESTED_RESOURCE_TYPES

# Root JSON paths into the output of `with_document` and `explode_bundle_entries`, respectively.
DOCUMENT = JsonPath.framed("document")
RESOURCE = JsonPath("entry").at("resource")

# Among duplicates of a resource in `explode_bundle_entries`, the latest sorts last by these columns.
ARRIVAL_ORDER = ("modified_at", "file_path", "entry_index")


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into `document` and flag it as `readable` if it is one complete JSON object."""
    parsed = select_once(df, "*", document=parse_framed(json_col))
    return parsed.withColumn("readable", is_single_json_object("document"))


def explode_bundle_entries(files: DataFrame) -> DataFrame:
    """Explode the `entry` array of each readable file into one row per element.

    In addition to the file's columns, each row has `entry_index`, `entry`, and the resource's
    `declared_type` and `id` (null unless they are strings).
    """
    file_cols = [name for name in files.columns if name != "bundle_json"]
    entries = with_document(files, "bundle_json").select(
        *file_cols, posexplode(_entry_array()).alias("entry_index", "entry")
    )
    return _with_resource_type_and_id(entries)


def extract_entries_of_type(files: DataFrame, declared_type: str) -> DataFrame:
    """Extract entries of the given type that have an id, plus malformed files, in a single pass.

    A malformed file yields one row with its contents in `broken_text` and a null entry.
    """
    file_cols = [name for name in files.columns if name != "bundle_json"]
    entries = with_document(files, "bundle_json").select(
        *file_cols,
        when(~col("readable"), col("bundle_json")).alias("broken_text"),
        posexplode_outer(_entry_array()).alias("entry_index", "entry"),
    )
    is_match = (col("declared_type") == declared_type) & (col("id") != "")
    return _with_resource_type_and_id(entries).filter(
        is_match | isnotnull("broken_text")
    )


def is_ingestible() -> Column:
    """Return a predicate matching bundle entries that are patients or conditions with an id."""
    predicate = col("declared_type").isin(*INGESTED_RESOURCE_TYPES) & (col("id") != "")
    return predicate.eqNullSafe(True)


def object_path() -> Column:
    """Build a resource's landing zone path from `batch_name`, `resource_type` and `id`."""
    return expr("batch_name || '/' || resource_type || '/' || id || '.json'")


def extract_ingestible_resources(files: DataFrame) -> DataFrame:
    """Extract ingestible entries with their landing zone `resource_type` and `object_path`."""
    return _with_object_path(explode_bundle_entries(files).filter(is_ingestible()))


def split_bundles(files: DataFrame) -> DataFrame:
    """Extract all ingestible resources and malformed files in a single pass.

    Each resource row has its `object_path` and its JSON in `text`. A file that is not a JSON object
    yields one row with `readable` set to false and the file contents in `text`.
    """
    # Avoid serializing from the VARIANT, which would turn a measurement of 4.0 into 4.
    entry_texts = from_json(
        "bundle_json", "entry ARRAY<STRING>", UNLIMITED_STRING_OPTIONS
    )["entry"]
    entries = arrays_zip(_entry_array().alias("entry"), entry_texts.alias("entry_text"))
    exploded = with_document(files, "bundle_json").select(
        "batch_name",
        "file_path",
        "readable",
        when(~col("readable"), col("bundle_json")).alias("broken_text"),
        posexplode_outer(entries).alias("entry_index", "both"),
    )
    filtered = _with_resource_type_and_id(exploded.select("*", "both.*")).filter(
        ~col("readable") | is_ingestible()
    )
    resource_text = from_json(
        "entry_text", "resource STRING", UNLIMITED_STRING_OPTIONS
    )["resource"]
    return _with_object_path(filtered).select(
        "object_path",
        "batch_name",
        "resource_type",
        "id",
        "file_path",
        "entry_index",
        "readable",
        coalesce("broken_text", resource_text).alias("text"),
    )


def _entry_array() -> Column:
    return when(col("readable"), DOCUMENT.at("entry").elements())


def _with_resource_type_and_id(entries: DataFrame) -> DataFrame:
    return select_once(
        entries,
        "*",
        declared_type=RESOURCE.at("resourceType").string(),
        id=RESOURCE.at("id").string(),
    )


def _with_object_path(entries: DataFrame) -> DataFrame:
    type_cases = [
        when(col("declared_type") == name, name.lower())
        for name in INGESTED_RESOURCE_TYPES
    ]
    typed_entries = entries.withColumn("resource_type", coalesce(*type_cases))
    return typed_entries.withColumn("object_path", object_path())
