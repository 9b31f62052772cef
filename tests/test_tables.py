"""Tests for table storage, the batch ledger and scratch tables."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chartloom.session import settings_applied
from chartloom.sources import scratch
from chartloom.sources.ledger import Step
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.tables import CODEC_SETTING, MissingTableError, Table
from tests.builders import NOON, make_source_df, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [table]"), ["batch"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, "batch STRING, n INT")


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_accepts_input_read_from_same_table(table, rows):
    assert table.replace(rows(("x", 1))) == 1
    for _ in range(3):
        table.replace(table.read().withColumn("n", col("n") * 2), {"why": "doubled"})
    assert collect_sorted_rows(table.read()) == [("x", 8)]
    assert table.notes() == {"why": "doubled"}


def test_failed_replace_preserves_existing_rows(spark, table, rows):
    table.replace(rows(("x", 1)))
    failing_df = spark.range(9).selectExpr(
        "'x' AS batch", "if(id < 8, 2, raise_error('stopped')) n"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("x", 1)]
    table.replace(rows(("y", 3)))
    assert collect_sorted_rows(table.read()) == [("y", 3)]


def test_append_ignores_uncommitted_files_from_killed_job(table, rows):
    table.replace(rows(("x", 1)))
    # Simulate the output of a completed task whose job was killed before committing.
    rows(("x", 2)).write.partitionBy("batch").parquet(
        f"{table.location()}/_temporary/0/task_1"
    )
    table.append(rows(("x", 2)))
    assert collect_sorted_rows(table.read()) == [("x", 1), ("x", 2)]


def test_partition_values_round_trip(table, rows):
    batch_names = ["007", "A b+c", "a/b", "é=50%20", "2025-01-01", "[x]*"]
    table.replace(rows(*[(name, 1) for name in batch_names]))
    assert sorted(table.partitions()) == sorted(batch_names)
    assert collect_sorted_rows(table.read(), "batch") == sorted(zip(batch_names))


def test_replace_partitions_clears_listed_partitions_without_new_rows(table, rows):
    table.replace(rows(("kept", 1), ("rewritten", 2), ("em ptied%", 3)))
    target_partitions = ["rewritten", "em ptied%", "absent"]
    assert table.replace_partitions(rows(("rewritten", 9)), target_partitions) == 1
    assert collect_sorted_rows(table.read()) == [("kept", 1), ("rewritten", 9)]
    assert table.replace_partitions(rows(), ["rewritten"]) == 0
    assert collect_sorted_rows(table.read()) == [("kept", 1)]


def test_add_columns_does_not_rewrite_data_files(table, rows):
    table.replace(rows(("x", 1)))
    original_files = table.read().inputFiles()
    new_schema = StructType.fromDDL("n STRING, `new.name` STRING")
    assert table.add_columns(new_schema) == ["new.name"]
    assert table.add_columns(new_schema) == []
    assert table.read().inputFiles() == original_files
    assert collect_sorted_rows(table.read()) == [("x", 1, None)]


def test_ledger_mark_preserves_other_steps_and_batches(spark, warehouse):
    loaded_at = datetime(2025, 7, 1)
    existing_rows = [
        {"batch_name": "nulls"},
        {
            "batch_name": "landed",
            "upload_gcs_complete": True,
            "upload_gcs_datetime": NOON,
        },
        {"batch_name": "other", "upload_postgres_complete": False},
    ]
    warehouse.source("batch_tracking").replace(
        make_source_df(spark, "batch_tracking", existing_rows)
    )
    warehouse.ledger.create_if_absent()
    warehouse.ledger.mark(Step.LOADED, ["nulls", "landed", "new"], loaded_at)
    assert collect_sorted_rows(warehouse.ledger.read()) == [
        ("landed", True, NOON, True, loaded_at),
        ("new", False, None, True, loaded_at),
        ("nulls", None, None, True, loaded_at),
        ("other", None, None, False, None),
    ]
    pending = warehouse.ledger.pending(Step.LANDED, ["unseen", "nulls", "landed"])
    assert pending == ["nulls", "unseen"]


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(shared_folder in path for path in materialized_df.inputFiles())


def test_release_deletes_scratch_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
    scratch.release(materialized_df)
    assert files and not any(file.exists() for file in files)


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(spark)


@pytest.mark.parametrize(
    "batch", ["id % 4", "id DIV 100"], ids=["scattered", "together"]
)
def test_small_table_has_one_file_per_partition_for_any_row_distribution(
    spark, table, batch
):
    input_df = spark.range(0, 400, 1, 4).selectExpr(f"string({batch}) AS batch", "id")
    assert table.replace(table.gathered_if_scattered(input_df)) == 400
    assert len(table.read().inputFiles()) == 4


def test_single_task_writes_more_partitions_than_open_file_limit(spark, table):
    input_df = spark.range(0, 400, 1, 1).selectExpr("string(id % 40) AS batch", "id")
    table.replace(input_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(input_df)
    assert len(table.read().inputFiles()) == 40


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_bytes_per_row_stays_stable_as_load_size_grows(spark, tmp_path, write):
    def measure_bytes_per_row(num_batches):
        # Each batch adds about 15,000 new persons, averaging four rows each.
        person_id_expr = (
            "md5(concat(id DIV 60000, '/', pmod(hash(id), 15000))) AS person_id"
        )
        table = Table(spark, str(tmp_path / str(num_batches)))
        row_count = write(
            table, spark.range(0, num_batches * 60_000, 1, 1).selectExpr(person_id_expr)
        )
        return (
            sum(
                file.stat().st_size for file in Path(table.location()).glob("*.parquet")
            )
            / row_count
        )

    assert measure_bytes_per_row(10) < 1.1 * measure_bytes_per_row(1)


@pytest.mark.parametrize(
    ("settings", "codec"), [({}, "ZSTD"), ({CODEC_SETTING: "gzip"}, "GZIP")]
)
def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, table, settings, codec
):
    with settings_applied(spark, settings):
        table.replace(spark.range(0, 3, 1, 1).selectExpr("'first' AS batch", "id"))
    (file,) = Path(table.location()).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
