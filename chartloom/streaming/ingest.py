"""Streaming ingestion. Each stream tracks its own input files and does not use the ledger."""

from __future__ import annotations

import functools
import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from chartloom.functions.clinical import strip_uuid_prefix
from chartloom.functions.times import parse_local_date
from chartloom.operators.resources import DOCUMENT, split_bundles, with_document
from chartloom.plans.landing import append_new_objects, filter_malformed_files
from chartloom.session import get_salt_bucket_count
from chartloom.sources.files import Folder
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.base import AppendingStream, Stream
from chartloom.streaming.feeds import with_event_time_watermark

logger = logging.getLogger(__name__)


class LandingStream(Stream):
    """Lands the first copy to arrive for each object path and quarantines malformed files.

    Paths are deduplicated against the landing zone itself, so the stream is stateless, duplicates
    may arrive arbitrarily far apart, and replaying a micro-batch after a restart is idempotent.
    """

    name = "landing"
    feed_table = "bundle_files"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.broken_files = warehouse.quarantine("streamed_broken_files", ["increment"])

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return split_bundles(feed).writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return self.warehouse.landing_zone.read()

    def apply(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        """Write one micro-batch of `split_bundles` output."""
        micro_batch.persist()
        try:
            batch_names, malformed_count = micro_batch.selectExpr(
                "collect_set(batch_name)", "count_if(NOT readable)"
            ).first()
            if malformed_count:
                malformed_files = filter_malformed_files(micro_batch).withColumn(
                    "increment", lit(str(micro_batch_id))
                )
                self.broken_files.replace_partitions(
                    malformed_files, [str(micro_batch_id)]
                )
                logger.warning(
                    "%d broken files are in %s", malformed_count, self.broken_files.path
                )
            append_new_objects(
                self.warehouse,
                micro_batch,
                batch_names,
                datetime.now(),
                is_increment=True,
            )
        finally:
            micro_batch.unpersist()


class OccurrenceStream(AppendingStream):
    """Transforms landed conditions into condition occurrence rows.

    Malformed objects are written to a separate partition in the same commit, and are counted in
    the `skipped` observed metric of the stream's progress reports.
    """

    name = "occurrences"
    feed_table = "landed_objects"
    partition_by = ("readable",)
    schema = (
        "object_path STRING, batch_name STRING, condition_occurrence_id STRING, person_id STRING, "
        "condition_source_value STRING, condition_start_date DATE, condition_end_date DATE, "
        "unreadable_text STRING, readable BOOLEAN"
    )

    def results(self, feed: DataFrame) -> DataFrame:
        objects = with_document(
            feed.filter("resource_type = 'condition'"), "resource_json"
        )
        return objects.select(
            "object_path",
            "batch_name",
            DOCUMENT.at("id").text().alias("condition_occurrence_id"),
            strip_uuid_prefix(DOCUMENT.at("subject", "reference").text()).alias(
                "person_id"
            ),
            DOCUMENT.at("code", "coding", 0, "code")
            .text()
            .alias("condition_source_value"),
            parse_local_date(DOCUMENT.at("onsetDateTime").text()).alias(
                "condition_start_date"
            ),
            parse_local_date(DOCUMENT.at("abatementDateTime").text()).alias(
                "condition_end_date"
            ),
            expr("if(readable, NULL, resource_json) AS unreadable_text"),
            "readable",
        ).observe("skipped", expr("count_if(NOT readable) AS unreadable_objects"))

    def read(self) -> DataFrame:
        return super().read().filter("readable").drop("unreadable_text", "readable")

    def skipped(self) -> DataFrame:
        """Return the malformed objects with their raw text."""
        malformed_objects = super().read().filter("NOT readable")
        return malformed_objects.select("object_path", "batch_name", "unreadable_text")


class PatientMatchStream(AppendingStream):
    """Left-joins each condition to patient records in its batch that land within `max_wait` of it.

    Unmatched conditions are emitted with nulls once the join window closes, and buffered rows are
    then evicted from state. The join is salted to avoid skew from placeholder patients: each
    patient is replicated to every salt bucket and each condition is hashed to one. Objects more
    than `lateness` behind the latest event time are reported by `follow` instead of being joined.
    """

    name = "patient_matches"
    feed_table = "landed_objects"
    schema = "condition_path STRING, patient_path STRING, person_id STRING, gender STRING, lag_ms BIGINT"

    def __init__(
        self,
        warehouse: Warehouse,
        max_wait: timedelta = timedelta(hours=24),
        lateness: timedelta = timedelta(hours=1),
    ):
        super().__init__(warehouse)
        self._wait = max_wait
        self._lateness = lateness

    @functools.cached_property
    def _slices(self) -> int:
        """Salt bucket count, saved with the checkpoint on first start as join state depends on it."""
        folder = Folder(self.warehouse.spark, self.folder)
        if not folder.matching("slices"):
            folder.add_text("slices", str(get_salt_bucket_count(self.warehouse.spark)))
        return int(folder.read_text("slices"))

    def results(self, feed: DataFrame) -> DataFrame:
        watermarked_feed = with_event_time_watermark(feed, "landed_at", self._lateness)

        def parse_valid_resources(resource_type: str) -> DataFrame:
            objects = watermarked_feed.filter(col("resource_type") == resource_type)
            return with_document(objects, "resource_json").filter("readable")

        conditions = parse_valid_resources("condition").select(
            "object_path",
            "batch_name",
            "event_time",
            strip_uuid_prefix(DOCUMENT.at("subject", "reference").text()).alias(
                "person_id"
            ),
            pmod(F.hash("object_path"), lit(self._slices)).alias("slice"),
        )
        patients = parse_valid_resources("patient").select(
            "object_path",
            "batch_name",
            "event_time",
            DOCUMENT.at("id").text().alias("person_id"),
            DOCUMENT.at("gender").text().alias("gender"),
        )
        patients = patients.withColumn(
            "slice", expr(f"explode(sequence(0, {self._slices - 1}))")
        )
        interval = f"INTERVAL {int(self._wait.total_seconds())} SECONDS"
        join_condition = expr(
            "c.batch_name = p.batch_name AND c.person_id = p.person_id AND c.slice = p.slice "
            f"AND p.event_time >= c.event_time - {interval} AND p.event_time <= c.event_time + {interval}"
        )
        return (
            conditions.alias("c")
            .join(patients.alias("p"), join_condition, "left")
            .selectExpr(
                "c.object_path AS condition_path",
                "p.object_path AS patient_path",
                "c.person_id",
                "p.gender",
                "(unix_micros(p.event_time) - unix_micros(c.event_time)) DIV 1000 AS lag_ms",
            )
        )
