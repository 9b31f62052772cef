"""Test erasure of person records. The malformed objects are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from chartloom.operators.lookup import BROADCAST_LIMIT_SETTING
from chartloom.plans.build import ModelRun
from chartloom.plans.erased import ErasedPersons
from chartloom.plans.erasure import erase
from chartloom.plans.ingest import Ingest
from chartloom.plans.upkeep import compact_landing_zone, import_tables
from chartloom.session import settings_applied
from chartloom.sources.inbox import PackedInbox
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.snapshot import Snapshot
from chartloom.sources.tables import Table
from tests.builders import (
    NOON,
    bundle,
    bundle_file,
    condition,
    make_source_df,
    landed,
    patient,
    raw_condition,
    collect_sorted_rows,
    write_snapshot,
)
from tests.metrics import collect_with_metric


def test_erasure_deletes_all_records_and_blocks_reingestion(spark, warehouse):
    def ingest(**bundles):
        files = [
            bundle_file(f"{batch}/1.json", text) for batch, text in bundles.items()
        ]
        Ingest(
            warehouse, PackedInbox(make_source_df(spark, "bundle_files", files)), NOON
        ).run()

    def find_files_with_erased_id():
        files = Path(warehouse.root).rglob("*.parquet")
        return [
            file
            for file in files
            if "gone" in str(pq.ParquetFile(file).read().to_pylist())
        ]

    malformed = [
        landed("C/patient/gone.json", '{"id": "gone'),
        landed("C/condition/x.json", "{"),
    ]
    warehouse.landing_zone.replace(make_source_df(spark, "landed_objects", malformed))
    warehouse.source("concept").replace(make_source_df(spark, "concept", []))
    relative_ref_condition = condition("d", subject={"reference": "Patient/gone"})
    ingest(
        A=bundle(
            patient("gone"),
            condition("c", "gone"),
            relative_ref_condition,
            patient("p"),
        ),
        B=bundle(patient("q"), condition("e", "q")),
    )
    compact_landing_zone(warehouse)
    ModelRun(warehouse, warehouse).build_all()
    unaffected_files = set(
        Path(warehouse.source("raw_patients").path).rglob("batch_name=B/*")
    )
    assert find_files_with_erased_id() and unaffected_files

    ids = create_small_dataframe(
        spark, [("gone",), (None,), ("gone",)], "person_id STRING"
    )
    report = erase(warehouse, ids)
    assert report.unchecked_objects == 1
    assert sorted(batch[:2] for batch in report.batches if batch.persons_erased) == [
        ("landed_objects", "A"),
        ("landed_objects", "C"),
        ("raw_conditions", "A"),
        ("raw_patients", "A"),
    ]
    assert all(file.exists() for file in unaffected_files)

    ingest(D=bundle(patient("gone"), condition("f", "gone"), patient("r")))
    assert not find_files_with_erased_id()
    assert collect_sorted_rows(warehouse.read("raw_patients"), "id") == [
        ("p",),
        ("q",),
        ("r",),
    ]
    assert collect_sorted_rows(
        warehouse.analytics("omop_person").read(), "person_id"
    ) == [("p",), ("q",)]


def test_import_and_erasure_write_records_without_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_replace = Table.replace

    def replace_with_metrics(table, rows, notes=None):
        if table.partition_by:
            shuffle_counts.append(
                sum(collect_with_metric(rows, "shuffleRecordsWritten")[1])
            )
        return original_replace(table, rows, notes)

    monkeypatch.setattr(Table, "replace", replace_with_metrics)
    conditions = [
        raw_condition(f"c{n}", f"p{n % 5}", batch_name="AB"[n % 2]) for n in range(100)
    ]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path / "given", raw_conditions=conditions)
    )
    import_tables(warehouse, snapshot, ["raw_conditions", "concept"])
    erase(warehouse, create_small_dataframe(spark, [("p0",)], "person_id STRING"))
    expected = sorted((f"c{n}",) for n in range(100) if n % 5)
    assert collect_sorted_rows(warehouse.read("raw_conditions"), "id") == expected
    assert shuffle_counts and not any(shuffle_counts)


def test_erasure_list_over_broadcast_limit_shuffles_only_candidate_rows(
    spark, warehouse
):
    erased = ErasedPersons(warehouse)
    erased.add(spark.range(1_000).selectExpr("string(id) AS person_id"))
    patients = spark.range(10_000).selectExpr("string(nullif(id, 0)) AS id")
    with settings_applied(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        retained_df = erased.removed_from(patients, "raw_patients")
    rows, shuffle_counts = collect_with_metric(retained_df, "shuffleRecordsWritten")
    assert sorted(int(row.id or 0) for row in rows) == [0, *range(1_000, 10_000)]
    assert max(shuffle_counts) < 1_200
