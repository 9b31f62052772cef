"""Audits of provider deliveries and their ingestion progress."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    col,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from chartloom.functions.documents import JsonPath
from chartloom.operators.lookup import Lookup
from chartloom.operators.projection import select_once, union_all
from chartloom.operators.resources import (
    DOCUMENT,
    explode_bundle_entries,
    is_ingestible,
    extract_ingestible_resources,
    with_document,
)
from chartloom.sources.ledger import Step
from chartloom.sources.schemas import RAW_TABLES

_REFERENCE_FIELDS = ("subject", "encounter")


def summarize_pending_batches(
    files: DataFrame, objects: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Summarize the size of each batch pending landing or loading. Other batches are not read."""
    completed_batches = ledger.filter(
        Step.LANDED.is_done() & Step.LOADED.is_done()
    ).collect()
    pending_df = union_all(
        [
            files.selectExpr(
                "batch_name", "octet_length(bundle_json) AS bytes", "modified_at"
            ),
            objects.selectExpr("batch_name", "true AS is_object"),
        ]
    ).filter(~col("batch_name").isin([batch.batch_name for batch in completed_batches]))
    batch_stats = pending_df.groupBy("batch_name").agg(
        count("bytes").alias("files"),
        zeroifnull(F.sum("bytes")).alias("file_bytes"),
        count("is_object").alias("objects"),
        F.min("modified_at").alias("oldest_file_at"),
    )
    return batch_stats.join(ledger, "batch_name", "left").select(
        "batch_name",
        (~Step.LANDED.is_done()).alias("needs_landing"),
        (~Step.LOADED.is_done()).alias("needs_loading"),
        *batch_stats.columns[1:],
    )


def count_entries_by_outcome(files: DataFrame) -> DataFrame:
    """Count kept, duplicate and skipped entries in readable files, by batch and resource type."""
    entries = explode_bundle_entries(files).withColumn(
        "kept_id", when(is_ingestible(), col("id"))
    )
    return entries.groupBy(
        "batch_name", col("declared_type").alias("resource_type")
    ).agg(
        count("*").alias("entries"),
        count_distinct("file_path").alias("files"),
        count_distinct("kept_id").alias("kept"),
        (count("kept_id") - count_distinct("kept_id")).alias("repeated"),
        (count("*") - count("kept_id")).alias("skipped"),
    )


def find_unresolved_references(files: DataFrame) -> DataFrame:
    """Count subject and encounter references that match no entry's `fullUrl` in the same file.

    References are resolved within each file's row, so only per-file counts are shuffled.
    """

    def extract_references(element: Column) -> Column:
        entry = JsonPath(element)
        resource = JsonPath(element).at("resource")
        return struct(
            entry.at("fullUrl").string().alias("address"),
            resource.at("resourceType").string().alias("resource_type"),
            *[
                resource.at(field, "reference").string().alias(field)
                for field in _REFERENCE_FIELDS
            ],
        )

    per_file = select_once(
        with_document(files, "bundle_json").filter("readable"),
        "batch_name",
        "file_path",
        entries=transform(DOCUMENT.at("entry").elements(), extract_references),
    )
    referenced_urls = concat(*[f"entries.{field}" for field in _REFERENCE_FIELDS])
    file_cols = ["batch_name", "file_path"]
    resolved_flags = [
        when(isnotnull(field), ~array_contains("missing", col(field))).alias(field)
        for field in _REFERENCE_FIELDS
    ]
    references = (
        per_file.withColumn(
            "missing", array_compact(array_except(referenced_urls, "entries.address"))
        )
        .select(*file_cols, "missing", inline("entries"))
        .select(*file_cols, "resource_type", *resolved_flags)
        .unpivot(
            [*file_cols, "resource_type"], list(_REFERENCE_FIELDS), "field", "resolves"
        )
        .dropna()
    )
    return references.groupBy("batch_name", "resource_type", "field").agg(
        expr("count(*) AS reference_count"),
        expr("count_if(NOT resolves) AS unresolved"),
        expr("count(DISTINCT if(resolves, NULL, file_path)) AS files_affected"),
    )


def find_rejected_objects(objects: DataFrame) -> DataFrame:
    """Return landed patients and conditions that are not JSON objects, with raw text and reason."""
    loadable_objects = objects.filter(col("resource_type").isin(*RAW_TABLES))
    return (
        with_document(loadable_objects, "resource_json")
        .filter("NOT readable")
        .selectExpr(
            "object_path",
            "batch_name",
            "resource_type",
            "if(resource_json = '', 'empty', 'malformed') AS reason",
            "bigint(octet_length(resource_json)) AS text_bytes",
            "resource_json",
        )
    )


def with_restore_source(rejects: DataFrame, files: DataFrame) -> DataFrame:
    """Add `restore_from`, the first inbox file that contains each rejected object's resource."""
    batches = [
        row.batch_name for row in rejects.select("batch_name").distinct().collect()
    ]
    restore_sources = (
        Lookup(rejects.select("object_path"), "object_path")
        .join(
            extract_ingestible_resources(files.filter(col("batch_name").isin(batches))),
            "left_semi",
        )
        .groupBy("object_path")
        .agg(F.min("file_path").alias("restore_from"))
    )
    return rejects.join(restore_sources, "object_path", "left")


def reconcile(
    files: DataFrame,
    objects: DataFrame,
    raw_dfs: Mapping[str, DataFrame],
    ledger: DataFrame,
) -> DataFrame:
    """Reconcile ids across the inbox, the landing zone and the raw table of each resource type.

    An id counts as `stranded` if it missed a step that the ledger marks as done, so no run will
    reprocess it. The three layers are unioned and aggregated once instead of being joined.
    """
    key_cols = ["batch_name", "resource_type", "id"]
    landed_id = regexp_replace(substring_index("object_path", "/", -1), r"\.json\z", "")
    loadable_objects = objects.filter(col("resource_type").isin(*raw_dfs))
    layers = [
        ("file", extract_ingestible_resources(files)),
        ("landed", loadable_objects.withColumn("id", landed_id)),
        *[
            ("raw", df.withColumn("resource_type", lit(kind)))
            for kind, df in raw_dfs.items()
        ],
    ]
    layer_ids = union_all(
        df.select(*key_cols, lit(layer).alias("place")) for layer, df in layers
    )
    presence_flags = (
        layer_ids.filter("id IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            expr("bool_or(place = 'file') AS in_file"),
            expr("bool_or(place = 'landed') AS landed"),
            expr("bool_or(place = 'raw') AS loaded"),
        )
    )
    counts = presence_flags.groupBy("batch_name", "resource_type").agg(
        expr("count_if(in_file) AS file_ids"),
        expr("count_if(landed) AS landed_ids"),
        expr("count_if(loaded) AS raw_ids"),
        expr("count_if(in_file AND NOT landed) AS not_landed"),
        expr("count_if(landed AND NOT loaded) AS not_loaded"),
    )
    missing_from_landing = when(Step.LANDED.is_done(), col("not_landed")).otherwise(0)
    missing_from_raw = when(Step.LOADED.is_done(), col("not_loaded")).otherwise(0)
    return counts.join(ledger, "batch_name", "left").select(
        *counts.columns, (missing_from_landing + missing_from_raw).alias("stranded")
    )
