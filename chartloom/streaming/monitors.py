"""Windowed delivery and landing metrics, written once the watermark passes the end of a window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, session_window, when, window

from chartloom.functions.times import from_instant
from chartloom.operators.resources import DOCUMENT, with_document
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.base import AppendingStream
from chartloom.streaming.feeds import with_event_time_watermark

DEFAULT_LATENESS = timedelta(hours=48)


class LandingMonitor(AppendingStream):
    """Counts landed objects per batch and hourly window, alerting if too many are malformed."""

    name = "landing_monitor"
    feed_table = "landed_objects"
    schema = (
        "batch_name STRING, hour_start TIMESTAMP_NTZ, objects BIGINT, patients BIGINT, "
        "conditions BIGINT, unreadable BIGINT, alert BOOLEAN"
    )

    def __init__(
        self,
        warehouse: Warehouse,
        lateness: timedelta = DEFAULT_LATENESS,
        alert_percent: int = 5,
    ):
        super().__init__(warehouse)
        self._lateness = lateness
        self._alert_percent = alert_percent

    def results(self, feed: DataFrame) -> DataFrame:
        return (
            with_document(
                with_event_time_watermark(feed, "landed_at", self._lateness),
                "resource_json",
            )
            .groupBy("batch_name", window("event_time", "1 hour").alias("hour_start"))
            .agg(
                expr("count(*) AS objects"),
                expr("count_if(readable AND resource_type = 'patient') AS patients"),
                expr(
                    "count_if(readable AND resource_type = 'condition') AS conditions"
                ),
                expr("count_if(NOT readable) AS unreadable"),
            )
            .withColumn("hour_start", from_instant("hour_start.start"))
            .withColumn(
                "alert", 100 * col("unreadable") > self._alert_percent * col("objects")
            )
        )


class DeliveryMonitor(AppendingStream):
    """Summarizes completed deliveries per batch: sessions of files at most `session_gap` apart."""

    name = "deliveries"
    feed_table = "bundle_files"
    schema = (
        "batch_name STRING, first_file_at TIMESTAMP_NTZ, last_file_at TIMESTAMP_NTZ, files BIGINT, "
        "broken_files BIGINT, entries BIGINT"
    )

    def __init__(
        self,
        warehouse: Warehouse,
        lateness: timedelta = DEFAULT_LATENESS,
        session_gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(warehouse)
        self._lateness = lateness
        self._quiet = session_gap

    def results(self, feed: DataFrame) -> DataFrame:
        delivery_window = session_window(
            "event_time", f"{int(self._quiet.total_seconds())} seconds"
        )
        return (
            with_document(
                with_event_time_watermark(feed, "modified_at", self._lateness),
                "bundle_json",
            )
            .withColumn("entries", when(col("readable"), DOCUMENT.at("entry").length()))
            .groupBy("batch_name", delivery_window)
            .agg(
                expr("min(modified_at) AS first_file_at"),
                expr("max(modified_at) AS last_file_at"),
                expr("count(*) AS files"),
                expr("count_if(NOT readable) AS broken_files"),
                expr("sum(zeroifnull(entries)) AS entries"),
            )
            .drop("session_window")
        )
