"""Data freshness audits: recording lag and unapplied corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, when

from chartloom.functions.times import parse_local_date
from chartloom.models.staging import staged_conditions, staged_patients
from chartloom.operators.keyed import last_per_key
from chartloom.operators.projection import union_all
from chartloom.operators.quantiles import day_quantiles
from chartloom.operators.records import LOAD_ORDER, condition_rows


def compute_recording_lag(
    raw_conditions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute per-batch percentiles of the days from a condition's onset to its recorded date.

    Only a condition's latest load in each batch counts. Lag is negative if recorded before onset.
    """
    lag_days = datediff(
        parse_local_date("recordeddate"), parse_local_date("onsetdatetime")
    )
    versions = condition_rows(raw_conditions, "id", *LOAD_ORDER, days=lag_days)
    latest_df = last_per_key(versions, ["id", "batch_name"], ["load_date"])
    return day_quantiles(
        latest_df.filter("days IS NOT NULL"), "batch_name", percentiles, "conditions"
    )


def find_unapplied_changes(
    raw_conditions: DataFrame, raw_patients: DataFrame, built_before: date
) -> DataFrame:
    """Find fields changed by later loads, for ids already in models built before `built_before`.

    An incremental run keeps the `stored_value`; only a full refresh applies the `latest_value`.
    All columns of the staging tables are compared, as the other keyed models derive from them.
    """
    tables = {
        "raw_patients": staged_patients(raw_patients, *LOAD_ORDER),
        "raw_conditions": staged_conditions(raw_conditions, *LOAD_ORDER),
    }
    return union_all(
        _find_changed_fields(versions, built_before).select(
            lit(name).alias("raw_table"), "*"
        )
        for name, versions in tables.items()
    )


def _find_changed_fields(versions: DataFrame, built_before: date) -> DataFrame:
    fields = [name for name in versions.columns if name not in ("id", *LOAD_ORDER)]
    version = struct(*LOAD_ORDER, *fields)
    version_pairs = versions.groupBy("id").agg(
        F.max(when(col("load_date") < lit(built_before), version)).alias("stored"),
        F.max(version).alias("latest"),
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col("stored")[name].cast("string").alias("stored_value"),
            col("latest")[name].cast("string").alias("latest_value"),
        )
        for name in fields
    ]
    return (
        version_pairs.filter("stored.load_date < latest.load_date")
        .select(
            "id", inline(array(*comparisons)), "latest.batch_name", "latest.load_date"
        )
        .filter("stored_value IS DISTINCT FROM latest_value")
    )
