"""End-to-end CLI tests, from ingesting bundle folders to publishing reports."""

import json
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

import chartloom
from chartloom.catalog import discover_queries
from chartloom.cli import main
from chartloom.plans.attempts import with_one_retry
from chartloom.streaming.monitors import LandingMonitor
from tests.builders import (
    CSV_HEADER,
    bundle,
    condition,
    patient,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return a directory with a synthetic inbox and vocabulary and a warehouse built from them."""
    fever = condition(
        "c", code={"coding": [{"code": "01"}]}, onsetDateTime="2024-05-01"
    )
    files = {
        "inbox/A/1.json": bundle(
            patient("p", gender="female", birthDate="2020-02-02"), fever
        ),
        "inbox/Broken/1.json": "no JSON",
        "concept.csv": f"{CSV_HEADER}\n1,Fever,Condition,V,C,S,01,20200101,20991231,\n",
        "next.csv": f"{CSV_HEADER}\n1,Pyrexia,Condition,V,C,S,01,20200101,20991231,\n",
    }
    root = write_files(tmp_path_factory.mktemp("site"), files)
    inputs = ["--inbox", f"{root}/inbox", "--vocabulary", f"{root}/concept.csv"]
    assert (
        main(["run", "--warehouse", f"{root}/warehouse", *inputs, "--retry-delay", "0"])
        == 1
    )
    return root


@pytest.fixture
def output_of(spark, tmp_path):
    def run(*argv):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        assert main([*argv, "--output", output_dir]) == 0
        return spark.read.parquet(output_dir)

    return run


def test_pipeline_publishes_reports_end_to_end(spark, root):
    warehouse = ["--warehouse", f"{root}/warehouse"]
    inbox = ["--inbox", f"{root}/inbox"]
    assert main(["ingest", *warehouse, *inbox, "--batch", "A", "--show-status"]) == 0
    assert main(["check", *warehouse]) == 1
    assert main(["repair", *warehouse]) == 0
    assert main(["recover", *warehouse, *inbox]) == 0
    assert main(["compact", *warehouse]) == 0
    assert (
        main(["publish", *warehouse, "--folder", f"{root}/out", "--retry-delay", "0"])
        == 0
    )
    report = spark.read.parquet(f"{root}/out/table=mart_condition_by_gender")
    assert collect_sorted_rows(report) == [("female", "01", "Fever", 1)]


def test_publish_writes_through_connector(spark, root, tmp_path):
    command = ["publish", "--warehouse", f"{root}/warehouse", "--retry-delay", "0"]
    with pytest.raises(ValueError, match="replace the last"):
        main([*command, "--connector", "json", "--option", f"path={tmp_path}/all"])
    assert (
        main(
            [*command, "--connector", "json", "--option", f"path={tmp_path}/{{table}}"]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/omop_person"), "person_id"
    ) == [("p",)]


def test_query_accepts_warehouse_input_files_and_parameters(root, output_of):
    data = ["--data", f"{root}/warehouse"]
    eras = output_of("query", "condition_eras", *data, "--set", "max_gap_days=5")
    assert collect_sorted_rows(eras, "person_id", "code") == [("p", "01")]
    ages = output_of(
        "query", "patient_demographics", *data, "--set", "as_of=2030-01-01"
    )
    assert collect_sorted_rows(ages, "age") == [(10,)]
    pending = output_of("query", "pending_batches", *data, "--inbox", f"{root}/inbox")
    assert collect_sorted_rows(pending, "batch_name", "files") == [("Broken", 1)]
    changes = output_of(
        "query", "vocabulary_release_diff", *data, "--release", f"{root}/next.csv"
    )
    assert collect_sorted_rows(changes) == [(1, "changed", "Fever", "Pyrexia", 1)]
    with pytest.raises(ValueError, match="max_gap_days"):
        output_of("query", "condition_eras", *data, "--set", "gap=5")


def test_sql_can_query_raw_model_and_merged_tables(spark, root, output_of):
    warehouse = ["--warehouse", f"{root}/warehouse"]
    ((load_date,),) = collect_sorted_rows(
        output_of("sql", *warehouse, "SELECT load_date FROM raw_patients")
    )
    assert main(["merge", *warehouse, "--load-date", str(load_date)]) == 0
    statement = """SELECT p.year_of_birth, patient_count
        FROM omop_person AS p JOIN current_person USING (person_id)
        JOIN current_condition_occurrence USING (person_id)
        JOIN running_prevalence ON snomed_code = condition_source_value"""
    assert collect_sorted_rows(output_of("sql", *warehouse, statement)) == [(2020, 1)]


def test_compact_imports_individual_object_files_only_once(warehouse, tmp_path):
    files = {
        "A b/patient/p.json": json.dumps(patient("p")),
        "A b/condition/empty.json": "",
    }
    command = ["compact", "--warehouse", warehouse.root, "--objects"]
    assert main([*command, write_files(tmp_path / "objects", files)]) == 0
    assert (
        main([*command, write_files(tmp_path / "later", dict.fromkeys(files, "{}"))])
        == 0
    )
    objects = warehouse.landing_zone.read().filter("landed_at IS NOT NULL")
    assert dict(collect_sorted_rows(objects, "object_path", "resource_json")) == files
    assert collect_sorted_rows(objects, "resource_type") == [
        ("condition",),
        ("patient",),
    ]


def test_streams_read_batch_folders_and_feeds(spark, root, warehouse, tmp_path):
    stream = ["stream", "--warehouse", warehouse.root]
    feed = ["--feed", str(tmp_path / "feed")]
    assert main([*stream, "landing", "--inbox", f"{root}/inbox"]) == 0
    warehouse.read("landed_objects").write.parquet(feed[1])
    assert (
        main(["heartbeat", "landed_objects", *feed, "--now", "2200-01-01T00:00"]) == 0
    )
    assert main([*stream, "landing_monitor", *feed]) == 0
    hourly_counts = LandingMonitor(warehouse).read()
    assert collect_sorted_rows(
        hourly_counts, "batch_name", "patients", "conditions"
    ) == [("A", 1, 1)]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text
        for name, query in discover_queries().items()
    )


def test_models_build_from_imported_snapshot(warehouse, awkward_dir):
    root = ["--warehouse", warehouse.root]
    assert main(["models", *root, "--select", "omop_concept"]) == 1
    assert (
        main(["import", *root, "--snapshot", awkward_dir, "--tables", "raw_patients"])
        == 0
    )
    args = [
        "--select",
        "mart_patient_age_distribution",
        "--as-of",
        "2031-01-01",
        "--full-refresh",
    ]
    assert main(["models", *root, *args]) == 0
    ages_df = warehouse.analytics("mart_patient_age_distribution").read()
    assert collect_sorted_rows(ages_df, "age") == [(0,), (11,), (15,), (None,)]


def test_failed_step_is_retried_exactly_once():
    divisors = iter([0, 1, 0, 0, 1])
    assert with_one_retry("dividing", lambda: 1 / next(divisors)) == 1
    with pytest.raises(ZeroDivisionError):
        with_one_retry("dividing", lambda: 1 / next(divisors))


def test_rejects_jvm_without_utf8_encoding(tmp_path):
    command = [sys.executable, "-m", "chartloom", "--master", "local[1]"]
    result = subprocess.run(
        [*command, "compact", "--warehouse", str(tmp_path / "warehouse")],
        cwd=Path(chartloom.__file__).parents[1],
        env=os.environ | {"JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and "-Dfile.encoding=UTF-8" in result.stderr
    assert not (tmp_path / "warehouse").exists()


def test_release_and_erase_commands_succeed(spark, root, tmp_path):
    # The secret is a dummy value for this test.
    write_files(tmp_path, {"secret": "hush\n", "ids": "nobody\n"})
    warehouse = ["--warehouse", f"{root}/warehouse"]
    folders = ["--folder", f"{tmp_path}/out", "--key-folder", f"{tmp_path}/key"]
    assert (
        main(["release", *warehouse, *folders, "--secret-file", f"{tmp_path}/secret"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/condition").count() == 1
    assert main(["erase", *warehouse, "--ids", f"{tmp_path}/ids"]) == 0
