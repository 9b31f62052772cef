"""Tests for table merges, incremental aggregates and table maintenance."""

from datetime import date
from pathlib import Path

import pytest

from chartloom.plans.merges import CurrentConditions, CurrentPersons, MergedTable
from chartloom.plans.running_prevalence import IncrementalPrevalence
from chartloom.plans.upkeep import pack_objects, remove_duplicate_loads
from chartloom.sources.tables import Table
from tests.builders import (
    coding,
    make_source_df,
    landed,
    raw_condition,
    raw_patient,
    collect_sorted_rows,
)

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
MAY = date(2025, 5, 1)


def inject_commit_failure(patch):
    def fail_commit(table, manifest):
        raise InterruptedError

    patch.setattr(Table, "_commit", fail_commit)


def test_person_merge_is_order_independent_idempotent_and_atomic(
    spark, warehouse, monkeypatch
):
    old_df = make_source_df(
        spark, "raw_patients", [raw_patient("p", gender="male", load_date=JANUARY)]
    )
    new_df = make_source_df(
        spark, "raw_patients", [raw_patient(id, load_date=MAY) for id in "ppq"]
    )
    persons = CurrentPersons(warehouse)
    persons.merge(new_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        persons.merge(old_df)
    assert collect_sorted_rows(persons.read(), "person_id") == [("p",), ("q",)]
    for load_df in (old_df, new_df, old_df):
        persons.merge(load_df)
    columns = ["person_id", "gender_source_value", "load_date", "first_load_date"]
    assert collect_sorted_rows(persons.read(), *columns) == [
        ("p", None, MAY, JANUARY),
        ("q", None, MAY, MAY),
    ]


def test_only_newer_version_restores_retracted_condition(spark, warehouse):
    def merge(status, load_date):
        row = raw_condition(
            "c", verificationstatus_coding=coding(status), load_date=load_date
        )
        conditions = CurrentConditions(warehouse)
        conditions.merge(make_source_df(spark, "raw_conditions", [row]))
        return collect_sorted_rows(conditions.read(), "load_date")

    assert merge("confirmed", JANUARY) == [(JANUARY,)]
    assert merge("entered-in-error", MARCH) == []
    assert merge("confirmed", JANUARY) == []
    assert merge("confirmed", MAY) == [(MAY,)]


def test_small_merge_does_not_rewrite_large_table(spark, warehouse):
    merged = MergedTable(
        warehouse, "t", "id", lambda df: df.groupBy("id").max("n").toDF("id", "n")
    )
    merged.merge(spark.range(50_000).selectExpr("id", "1 AS n"))
    base_files = set(merged.table.read().inputFiles())
    merged.merge(spark.range(1).selectExpr("id", "2 AS n"))
    assert base_files < set(merged.table.read().inputFiles())
    assert collect_sorted_rows(merged.read().groupBy("n").count()) == [
        (1, 49_999),
        (2, 1),
    ]
    merged.merge(spark.range(1, 30_000).selectExpr("id", "3 AS n"))
    assert list(merged.table.partitions()) == ["settled"]
    assert collect_sorted_rows(merged.read().groupBy("n").count()) == [
        (1, 20_000),
        (2, 1),
        (3, 29_999),
    ]


def test_incremental_prevalence_counts_each_load_exactly_once(
    spark, warehouse, monkeypatch
):
    def make_load_df(*pairs):
        return make_source_df(
            spark, "raw_conditions", [raw_condition("c", *pair) for pair in pairs]
        )

    first_df = make_load_df(("p", "A"), ("p", "A"), ("p", None))
    second_df = make_load_df(("p", "A"), ("q", "A"), ("p", None), (None, "B"))
    prevalence = IncrementalPrevalence(warehouse)
    prevalence.apply("1", first_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        prevalence.apply("2", second_df)
    for load_name, load_df in [("2", second_df), ("2", second_df), ("1", first_df)]:
        prevalence.apply(load_name, load_df)
    assert collect_sorted_rows(prevalence.read()) == [
        ("A", 1, 2, 2, 4),
        ("B", 0, 0, 0, 1),
        (None, 1, 1, 1, 2),
    ]


def test_deduplication_rewrites_only_batches_with_duplicates(spark, warehouse):
    duplicates = [raw_patient("p", load_date=day) for day in (MAY, JANUARY, JANUARY)]
    table = warehouse.source("raw_patients")
    table.replace(
        make_source_df(
            spark, "raw_patients", [*duplicates, raw_patient("p", batch_name="B")]
        )
    )
    untouched_files = {
        path for path in table.read().inputFiles() if "batch_name=B" in path
    }
    assert sorted(remove_duplicate_loads(table)) == [("A", 3, 1), ("B", 1, 0)]
    assert collect_sorted_rows(table.read(), "batch_name", "load_date") == [
        ("A", JANUARY),
        ("B", JANUARY),
    ]
    assert untouched_files < set(table.read().inputFiles())
    assert sorted(remove_duplicate_loads(table)) == [("A", 1, 0), ("B", 1, 0)]


def test_compaction_is_lossless_and_splits_large_batches(spark, warehouse):
    objects = [landed(f"Big+ 1/patient/{n}.json", "é" * 50) for n in range(300)]
    objects_df = make_source_df(
        spark, "landed_objects", [*objects, landed("Small/encounter/1.json", "")]
    )
    zone = warehouse.landing_zone
    pack_objects(objects_df, zone, file_bytes=10_000)
    files = {
        name: list(Path(path).rglob("*.parquet"))
        for name, path in zone.partitions().items()
    }
    assert {name: len(paths) for name, paths in files.items()} == {
        "Big+ 1": 3,
        "Small": 1,
    }
    pack_objects(zone.read(), zone)
    assert len(zone.read().inputFiles()) == 2
    assert collect_sorted_rows(zone.read()) == collect_sorted_rows(objects_df)
