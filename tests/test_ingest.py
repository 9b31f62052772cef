"""Tests for ingestion from on-disk batch folders. All bundles, valid or malformed, are synthetic."""

import json

import pytest
from pyspark.sql.functions import expr

from chartloom.operators.flatten import MAX_COLUMNS
from chartloom.plans import status
from chartloom.plans.ingest import (
    Ingest,
    UnknownBatchError,
    ingest_batches_concurrently,
)
from chartloom.plans.landing import broken_files
from chartloom.plans.loading import RawLoad, unreadable_objects
from chartloom.sources.inbox import FolderInbox, PackedInbox
from chartloom.sources.schemas import INGEST_TABLES
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import Warehouse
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
    write_files,
)
from tests.metrics import collect_with_metric


@pytest.fixture
def ingest(spark, warehouse, tmp_path):
    def make_job(file_contents, **options):
        inbox = FolderInbox(spark, write_files(tmp_path / "in box+", file_contents))
        return Ingest(warehouse, inbox, NOON, **options)

    return make_job


def snapshot_file_mtimes(folder):
    return {
        (path, path.stat().st_mtime_ns) for path in folder.rglob("*") if path.is_file()
    }


def test_ingest_lands_and_loads_bundles_idempotently(warehouse, ingest, tmp_path):
    first = patient(
        "p", gender="first", extension=[{"valueDecimal": 4.0}], multipleBirthInteger=2
    )
    claim = {"resourceType": "Claim", "id": "x", "contained": [patient("n")]}
    skipped = [patient(""), patient(5), claim]
    second = patient("p", gender="second")
    job = ingest(
        {
            "A b+[1]/1.json": bundle(*skipped, first, second, condition("c")),
            "A b+[1]/2 (2).json": bundle(patient("p", gender="third")),
            "B/1.json": bundle(patient("p", gender="x")).replace(
                '"x"', '"lost", "gender": "last"'
            ),
            "B/no entries.json": "{}",
        }
    )
    (tmp_path / "in box+" / "Empty").mkdir()
    report = job.run()

    assert report.landing.new_objects == 3
    assert report.load.rows == {"raw_patients": 2, "raw_conditions": 1}
    patients = warehouse.read("raw_patients", all_columns=True)
    assert collect_sorted_rows(
        patients, "batch_name", "gender", "multiplebirthinteger", "load_date"
    ) == [
        ("A b+[1]", "first", 2, NOON.date()),
        ("B", "last", None, NOON.date()),
    ]
    assert "extension" not in patients.columns
    lineage = status.get_object_lineage(warehouse).filter("entry_index = 3").first()
    assert (lineage.object_path, lineage.file_path) == (
        "A b+[1]/patient/p.json",
        "A b+[1]/1.json",
    )
    assert json.dumps(json.loads(lineage.resource_json)) == json.dumps(first)
    assert collect_sorted_rows(status.get_batch_status(warehouse, report)) == [
        ("A b+[1]", True, NOON, True, NOON, False, 1, 1),
        ("B", True, NOON, True, NOON, False, 1, 0),
        ("Empty", True, NOON, True, NOON, False, 0, 0),
    ]

    mtimes_before = snapshot_file_mtimes(tmp_path)
    assert job.run().load.rows == {}
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_malformed_file_fails_only_its_batch_until_fixed(warehouse, ingest):
    valid_json = bundle(patient("p"))
    malformed = {
        "Cut/2.json": valid_json[:-5],
        "Empty/2.json": "",
        "Hidden/_2.json": valid_json[:-1],
        "List/2.json": "[]",
    }
    report = ingest(
        {"Cut/1.json": valid_json, "Good/1.json": valid_json, **malformed}
    ).run()
    assert report.landing.failed_batches == ["Cut", "Empty", "Hidden", "List"]
    assert collect_sorted_rows(broken_files(warehouse).read(), "file_path") == sorted(
        zip(malformed)
    )
    assert collect_sorted_rows(warehouse.landing_zone.read(), "batch_name") == [
        ("Good",)
    ]
    assert collect_sorted_rows(warehouse.ledger.read(), "batch_name") == [("Good",)]

    assert ingest({"Cut/2.json": valid_json}).run("Cut").load.loaded_batches == ["Cut"]
    remaining_failures = collect_sorted_rows(
        broken_files(warehouse).read(), "batch_name"
    )
    assert remaining_failures == [("Empty",), ("Hidden",), ("List",)]


def test_single_batch_run_does_not_read_other_batches(warehouse, ingest):
    job = ingest({"A+ 1/1.json": bundle(patient("a")), "A+ 10/1.json": "never read"})
    with pytest.raises(UnknownBatchError):
        job.run("A  1")
    assert job.run("A+ 1").landing.failed_batches == []
    assert collect_sorted_rows(warehouse.ledger.read(), "batch_name") == [("A+ 1",)]
    batch_df = status.get_batch_rows(warehouse, "A+ 1")
    assert collect_sorted_rows(batch_df, "raw_table", "id") == [("raw_patients", "a")]


def test_ingest_keeps_existing_objects_and_removes_stale_rows(spark, warehouse, ingest):
    objects = [
        landed("A/patient/p.json", patient("p", gender="old")),
        landed("A/condition/c.json", "{"),
    ]
    warehouse.landing_zone.replace(make_source_df(spark, "landed_objects", objects))
    existing = [raw_condition("left behind"), raw_condition("kept", batch_name="Other")]
    warehouse.source("raw_conditions").replace(
        make_source_df(spark, "raw_conditions", existing)
    )

    report = ingest(
        {"A/1.json": bundle(patient("p", gender="new"), condition("c"))}
    ).run()
    assert report.landing.new_objects == 0
    assert report.load.unreadable_objects == {"raw_patients": 0, "raw_conditions": 1}
    assert collect_sorted_rows(
        unreadable_objects(warehouse, "condition").read(), "resource_json"
    ) == [("{",)]
    assert collect_sorted_rows(warehouse.read("raw_patients"), "gender") == [("old",)]
    assert collect_sorted_rows(warehouse.read("raw_conditions"), "id") == [("kept",)]


def test_quarantine_rescans_only_batches_with_unreadable_objects(
    spark, warehouse, monkeypatch
):
    objects = [
        landed("Cut/patient/p.json", "{"),
        landed("Cut/patient/p.json", "{"),
        landed("Cut/condition/c.json", condition("c")),
        landed("Null/patient/p.json", "") | {"resource_json": None},
        landed("Sound/patient/p.json", patient("p")),
    ]
    warehouse.landing_zone.replace(
        make_source_df(spark, "landed_objects", objects).coalesce(1)
    )
    files_read = {}
    original_replace = Table.replace_partitions

    def spy_replace_partitions(table, df, batches):
        if "/quarantine/" in table.path:
            files_read[table.path] = sum(collect_with_metric(df, "numFiles")[1])
        return original_replace(table, df, batches)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    report = Ingest(
        warehouse, PackedInbox(make_source_df(spark, "bundle_files", [])), NOON
    ).run()
    assert report.load.rows == {"raw_patients": 1, "raw_conditions": 1}
    assert report.load.unreadable_objects == {"raw_patients": 3, "raw_conditions": 0}
    patients = unreadable_objects(warehouse, "patient")
    conditions = unreadable_objects(warehouse, "condition")
    quarantined = collect_sorted_rows(patients.read(), "batch_name", "resource_json")
    assert quarantined == [("Cut", "{"), ("Cut", "{"), ("Null", None)]
    assert conditions.read().isEmpty()
    assert files_read == {patients.path: 2, conditions.path: 0}


def test_valid_or_empty_reload_clears_quarantine(spark, warehouse):
    def load_and_get_quarantined(*payloads):
        objects = make_source_df(
            spark, "landed_objects", [landed("A/patient/p.json", p) for p in payloads]
        )
        load = RawLoad(warehouse, ["A"], objects=objects)
        load.write_rows("patient", NOON.date())
        load.set_aside_unreadable("patient")
        return collect_sorted_rows(
            unreadable_objects(warehouse, "patient").read(), "resource_json"
        )

    assert (load_and_get_quarantined("{"), load_and_get_quarantined(patient("p"))) == (
        [("{",)],
        [],
    )
    assert (load_and_get_quarantined("["), load_and_get_quarantined()) == ([("[",)], [])


def test_later_batch_evolves_raw_table_schema(warehouse, ingest):
    ingest({"A/1.json": bundle(patient("a", multipleBirthBoolean=True))}).run()
    fields = {
        "multipleBirthBoolean": "yes",
        "meta": {"tag": ["t"]},
        "batch": {"name": "theirs"},
    }
    ingest({"B/1.json": bundle(patient("b", **fields))}).run()
    table = warehouse.source("raw_patients")
    columns = ["batch_name", "multiplebirthboolean", "meta_tag", "resource_batch_name"]
    assert collect_sorted_rows(table.read(), *columns) == [
        ("A", True, None, None),
        ("B", None, '["t"]', "theirs"),
    ]
    assert table.schema()["meta_tag"].metadata == {"kind": "json"}


def test_run_interrupted_after_any_write_is_restartable(spark, warehouse):
    files = [
        bundle_file("A/1.json", bundle(patient("p"), condition("c"), condition("d")))
    ]
    inbox = PackedInbox(make_source_df(spark, "bundle_files", files))
    written_tables = []

    def fail_after_first_write(table):
        written_tables.append(table)
        if written_tables.count(table) == 1:
            raise InterruptedError

    for _ in range(3):
        with pytest.raises(InterruptedError):
            Ingest(warehouse, inbox, NOON, fail_after_first_write).run()
        assert warehouse.ledger.read().filter("upload_postgres_complete").isEmpty()
    Ingest(warehouse, inbox, NOON, fail_after_first_write).run()

    assert written_tables.count("landed_objects") == 2
    assert collect_sorted_rows(status.count_stored_records(warehouse)) == [
        ("A", "condition", 2, 2, 2, True),
        ("A", "patient", 1, 1, 1, True),
    ]


def test_lineage_excludes_imported_objects(spark, warehouse):
    imported = [landed("A/patient/p.json", patient("p"))]
    warehouse.landing_zone.replace(make_source_df(spark, "landed_objects", imported))
    assert status.get_object_lineage(warehouse).isEmpty()


def test_new_json_column_contains_only_json(warehouse, ingest):
    sites = {
        "array": [{"text": "arm"}],
        "none": None,
        "object": {"text": "arm"},
        "string": "arm",
    }
    ingest(
        {"A/1.json": bundle(*[condition(id, bodySite=s) for id, s in sites.items()])}
    ).run()
    ingest({"B/1.json": bundle(condition("later", bodySite="leg"))}).run()
    assert collect_sorted_rows(
        warehouse.source("raw_conditions").read(), "id", "bodysite"
    ) == [
        ("array", '[{"text":"arm"}]'),
        ("later", '"leg"'),
        ("none", None),
        ("object", None),
        ("string", '"arm"'),
    ]


def test_lands_files_with_hidden_or_special_names(warehouse, ingest):
    names = ["_1.json", ".2.json", "2025-06-01T10:00:00.json", "_inner/%20.json.gz"]
    file_contents = {
        f"A/{name}": bundle(patient(f"p{n}")) for n, name in enumerate(names)
    }
    assert (
        ingest(file_contents | {"A/._1.json.crc": "a checksum"}).run().failed_batches
        == []
    )
    assert collect_sorted_rows(warehouse.landing_zone.read(), "file_path") == sorted(
        zip(file_contents)
    )


@pytest.mark.parametrize("millions", [19, 21])
def test_large_attachment_is_ingested_without_truncation(warehouse, ingest, millions):
    photo = [{"data": 'é\\"' + "x" * millions * 1_000_000}]
    report = ingest({"A/1.json": bundle(patient("p", photo=photo, gender="x"))}).run()
    assert not report.failed_batches
    loaded_df = (
        warehouse.source("raw_patients").read().selectExpr("gender", "length(photo)")
    )
    expected = json.dumps(photo, ensure_ascii=False, separators=(",", ":"))
    assert collect_sorted_rows(loaded_df) == [("x", len(expected))]


def test_batch_over_column_limit_is_preserved_and_does_not_block_others(
    warehouse, ingest
):
    wide = patient("w", gender="x", **{f"key{n}": n for n in range(MAX_COLUMNS + 1)})
    report = ingest(
        {"Wide/1.json": bundle(wide), "B/1.json": bundle(patient("b", new="y"))}
    ).run()
    assert report.load.loaded_batches == ["B", "Wide"]
    assert report.load.overflowing_batches == ["Wide"]
    patients = warehouse.source("raw_patients").read()
    normal_row, overflow_row = collect_sorted_rows(
        patients, "new", "gender", "unflattened"
    )
    assert normal_row == ("y", None, None)
    assert overflow_row[1] == "x" and json.loads(overflow_row[2]) == wide


def test_spark_job_failure_is_isolated_to_its_batch(spark, warehouse, tmp_path):
    files = [bundle_file(f"{batch}/1.json", bundle(patient("p"))) for batch in "AB"]
    make_source_df(spark, "bundle_files", files).write.parquet(f"{tmp_path}/packed")
    packed = spark.read.parquet(f"{tmp_path}/packed")
    fail_expr = expr("if(batch_name = 'A', raise_error('unreadable'), bundle_json)")
    report = Ingest(
        warehouse, PackedInbox(packed.withColumn("bundle_json", fail_expr)), NOON
    ).run()
    assert (report.failed_batches, report.load.loaded_batches) == (["A"], ["B"])


def test_concurrent_ingest_matches_single_run(spark, tmp_path):
    file_contents = {
        f"{batch}/1.json": bundle(
            patient("p", shared=batch, **{f"own{batch}": 1}), condition("c")
        )
        for batch in "abcd"
    }
    inbox = FolderInbox(
        spark, write_files(tmp_path / "inbox", file_contents | {"e/1.json": "{"})
    )
    single, concurrent = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("together", "apart")
    )
    assert (
        ingest_batches_concurrently(concurrent, inbox, NOON)
        == Ingest(single, inbox, NOON).run()
    )
    for name in INGEST_TABLES:
        expected, actual = (
            target.read(name, all_columns=True) for target in (single, concurrent)
        )
        assert sorted(actual.columns) == sorted(expected.columns)
        assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
            expected
        )
