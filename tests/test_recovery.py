"""Test recovery of corrupt objects and late-arriving files. The corrupt payloads are synthetic."""

import json
import os
from datetime import date, timedelta

import pytest

from chartloom.plans.ingest import Ingest
from chartloom.plans.recovery import catch_up, restore_unreadable
from chartloom.plans.upkeep import remove_duplicate_loads
from chartloom.sources.inbox import FolderInbox
from chartloom.sources.ledger import Step
from tests.builders import (
    NOON,
    bundle,
    make_source_df,
    landed,
    patient,
    raw_patient,
    collect_sorted_rows,
    write_files,
)

LATER = NOON + timedelta(days=9)


def test_only_unreadable_objects_are_restored(spark, warehouse, tmp_path):
    objects = [
        landed("A/patient/cut.json", '{"id": "cu'),
        landed("A/patient/lost.json", ""),
        landed("A/patient/sound.json", patient("sound", gender="stored")),
        landed("A/encounter/stray.json", ""),
        landed("B/patient/cut.json", "<html>"),
    ]
    warehouse.landing_zone.replace(make_source_df(spark, "landed_objects", objects))
    files = {
        "A/1.json": bundle(
            patient("sound", gender="other"), patient("cut", gender="first")
        ),
        "A/2.json": bundle(patient("cut", gender="second")),
    }
    inbox = FolderInbox(spark, write_files(tmp_path / "inbox", files))

    assert [restore_unreadable(warehouse, inbox, LATER) for _ in range(2)] == [1, 0]
    expected = {row["object_path"]: row["resource_json"] for row in objects}
    restored_patient = patient("cut", gender="first")
    expected["A/patient/cut.json"] = json.dumps(restored_patient, separators=(",", ":"))
    actual = collect_sorted_rows(
        warehouse.landing_zone.read(), "object_path", "resource_json"
    )
    assert actual == sorted(expected.items())


def test_late_file_appends_rows_without_updating_existing_rows(
    spark, warehouse, tmp_path
):
    inbox = FolderInbox(
        spark, write_files(tmp_path / "inbox", {"A/1.json": bundle(patient("p"))})
    )
    Ingest(warehouse, inbox, NOON).run()
    ledger_before = collect_sorted_rows(warehouse.ledger.read())
    write_files(
        tmp_path / "inbox",
        {"A/2.json": bundle(patient("p", gender="x"), patient("late"))},
    )

    assert [
        catch_up(warehouse, inbox, LATER).rows["raw_patients"] for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(
        warehouse.read("raw_patients"), "id", "gender", "load_date"
    ) == [
        ("late", None, LATER.date()),
        ("p", None, NOON.date()),
    ]
    assert collect_sorted_rows(warehouse.ledger.read()) == ledger_before


def test_catch_up_does_not_duplicate_or_drop_imported_rows(spark, warehouse, tmp_path):
    imported_rows = [raw_patient("p"), raw_patient("archived")]
    warehouse.source("raw_patients").replace(
        make_source_df(spark, "raw_patients", imported_rows)
    )
    for step in Step:
        warehouse.ledger.mark(step, ["A"], NOON)
    files = {
        "A/1.json": bundle(patient("p"), patient("late")),
        "New/1.json": bundle(patient("n")),
    }

    catch_up(
        warehouse, FolderInbox(spark, write_files(tmp_path / "inbox", files)), LATER
    )
    assert dict(
        collect_sorted_rows(warehouse.read("raw_patients"), "id", "load_date")
    ) == {
        "archived": date(2025, 1, 1),
        "late": LATER.date(),
        "p": date(2025, 1, 1),
    }


def test_catch_up_skips_processed_files(spark, warehouse, tmp_path):
    inbox = FolderInbox(
        spark, write_files(tmp_path / "inbox", {"A/1.json": bundle(patient("p"))})
    )
    Ingest(warehouse, inbox, NOON).run()
    processed_file = tmp_path / "inbox" / "A" / "1.json"
    original_mtime_ns = processed_file.stat().st_mtime_ns
    processed_file.write_text("this would fail the batch")
    os.utime(processed_file, ns=(original_mtime_ns, original_mtime_ns))
    assert catch_up(warehouse, inbox, LATER).landing.failed_batches == []


def test_deduplication_recovers_from_interrupted_partition_overwrite(
    spark, warehouse, monkeypatch
):
    table = warehouse.source("raw_patients")
    table.replace(
        make_source_df(spark, "raw_patients", [raw_patient(id) for id in "ppq"])
    )
    original_replace_partitions = table.replace_partitions

    def clear_partitions_and_fail(df, batches):
        original_replace_partitions(df.limit(0), batches)
        raise InterruptedError

    monkeypatch.setattr(table, "replace_partitions", clear_partitions_and_fail)
    with pytest.raises(InterruptedError):
        remove_duplicate_loads(table)
    remove_duplicate_loads(warehouse.source("raw_patients"))
    assert collect_sorted_rows(table.read(), "id") == [("p",), ("q",)]
