"""Tests for model runs, data quality checks and publishing."""

import pytest

from chartloom.models import definitions as models
from chartloom.models import queries
from chartloom.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    count_failures,
)
from chartloom.operators.lookup import BROADCAST_LIMIT_SETTING
from chartloom.plans.build import ModelRun, ModelRunError, Status, raise_unless_built
from chartloom.plans.data_checks import run_checks
from chartloom.plans.publish import CatalogDestination, FolderDestination, publish
from chartloom.session import settings_applied
from chartloom.sources.scratch import create_small_dataframe
from chartloom.sources.snapshot import Snapshot
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import Warehouse
from tests.builders import (
    raw_condition,
    raw_patient,
    collect_sorted_rows,
    write_snapshot,
)
from tests.metrics import collect_with_metric

SAMPLE_TABLES = {
    "raw_patients": [
        raw_patient("p", gender="male", birthdate="2020-12-31"),
        raw_patient("p", gender="MALE", birthdate="2020", batch_name="B"),
    ],
    "raw_conditions": [
        raw_condition("c1", "p", "01", "2021-01-01T10:00:00", "unknown"),
        raw_condition("c2", "stranger", "01", ""),
        raw_condition("c3"),
    ],
    "concept": [{"concept_id": 1, "concept_code": "01", "concept_name": "Fever"}] * 2,
}
# Synthetic data with duplicate rows and null IDs, genders, codes and names.
EDGE_CASE_TABLES = {
    "raw_patients": [
        *[raw_patient("p", gender=gender) for gender in ("male", "male", "", None)],
        *[raw_patient(id, gender="female") for id in ("q", "healthy", None)],
    ],
    "raw_conditions": [
        raw_condition("c", person, code)
        for person in ("p", "p", "q", "stranger", None)
        for code in ("01", "02", "unknown", None)
    ],
    "concept": [
        {"concept_code": code, "concept_name": name}
        for code, name in [
            ("01", "A"),
            ("01", "A"),
            ("01", None),
            ("02", "A"),
            (None, "B"),
        ]
    ],
}
CODE_REPORTS = [
    models.CONDITION_SUMMARY,
    models.CONDITION_PREVALENCE,
    models.CONDITION_BY_GENDER,
]


@pytest.fixture(scope="module")
def full_run(spark, tmp_path_factory):
    sources = Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("snapshot"), **SAMPLE_TABLES)
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    return warehouse, ModelRun(warehouse, sources).build_all()


@pytest.fixture
def built(full_run):
    return full_run[0]


def test_duplicate_concepts_and_persons_fan_out_occurrences(built):
    assert collect_sorted_rows(built.analytics("mart_condition_by_gender").read()) == [
        ("MALE", "01", "Fever", 2),
        ("male", "01", "Fever", 2),
        (None, "01", "Fever", 2),
        (None, None, None, 1),
    ]
    prevalence = built.analytics("mart_condition_prevalence").read()
    assert collect_sorted_rows(prevalence) == [
        ("01", "Fever", 2, 4),
        (None, None, 0, 1),
    ]


def test_code_reports_share_one_occurrence_aggregate(built, monkeypatch):
    files_read, original_replace = [], Table.replace

    def spy_replace(table, df, notes):
        files_read.append(frozenset(df.inputFiles()))
        return original_replace(table, df, notes)

    monkeypatch.setattr(Table, "replace", spy_replace)
    raise_unless_built(ModelRun(built, built).build_all(CODE_REPORTS))
    assert len(files_read) == 3 and len(set(files_read)) == 1
    occurrences = built.analytics(models.CONDITION_OCCURRENCE.table).read()
    assert files_read[0].isdisjoint(occurrences.inputFiles())


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("tables", [EDGE_CASE_TABLES, {}], ids=["odd", "empty"])
def test_reports_built_together_match_standalone_builds(
    spark, warehouse, tmp_path, tables
):
    sources = Snapshot(spark, write_snapshot(tmp_path / "snapshot", **tables))
    raise_unless_built(ModelRun(warehouse, sources).build_all(CODE_REPORTS))
    for model in CODE_REPORTS:
        actual = warehouse.analytics(model.table).read()
        expected = models.derive_model(model, sources.read)
        assert actual.dtypes == expected.dtypes
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_corrupt_patient_file_fails_only_gender_report(spark, warehouse, tmp_path):
    snapshot_dir = write_snapshot(tmp_path / "snapshot", **SAMPLE_TABLES)
    (tmp_path / "snapshot" / "raw_patients.parquet").write_text(
        "made up: not a Parquet file"
    )
    results = ModelRun(warehouse, Snapshot(spark, snapshot_dir)).build_all(CODE_REPORTS)
    assert {name: result.status for name, result in results.items()} == {
        "condition_by_gender": Status.FAILED,
        "condition_prevalence": Status.BUILT,
        "condition_summary": Status.BUILT,
    }


def test_ages_use_current_date_by_default(spark, built):
    current_year = spark.sql("SELECT year(current_date())").first()[0]
    ages = built.analytics("mart_patient_age_distribution").read()
    assert collect_sorted_rows(ages) == [(current_year - 2020, 1), (None, 1)]


def test_run_reports_rows_written_and_unparseable_timestamps(full_run):
    _, results = full_run
    staged = [
        results[name]
        for name in ("stage_patients", "stage_conditions", "build_concept")
    ]
    assert [(r.rows_written, r.unreadable_times) for r in staged] == [
        (2, 1),
        (3, 2),
        (2, 0),
    ]


def test_staging_and_clinical_tables_keep_their_descriptions(built):
    for model in models.MODELS:
        table = built.analytics(model.table)
        assert table.notes()["description"] == model.description
        if model.input_key:
            assert all(column.metadata["comment"] for column in table.read().schema)


def test_incremental_run_inserts_only_new_and_null_keys(spark, warehouse, tmp_path):
    def run(name, concepts, **options):
        rows = [
            {"concept_id": id, "concept_name": concept_name}
            for id, concept_name in concepts
        ]
        sources = Snapshot(spark, write_snapshot(tmp_path / name, concept=rows))
        return (
            ModelRun(warehouse, sources, **options).build(models.CONCEPT).rows_written
        )

    table = warehouse.analytics(models.CONCEPT.table)
    assert run("first", [(1, "old"), (None, "x")]) == 2
    initial_files = set(table.read().inputFiles())
    assert run("second", [(1, "changed"), (2, "a"), (2, "b"), (None, "x")]) == 3
    assert run("third", [(1, "changed"), (2, "c")]) == 0
    assert initial_files < set(table.read().inputFiles())
    stored_rows = collect_sorted_rows(table.read(), "concept_id", "concept_name")
    assert stored_rows == [(1, "old"), (2, "a"), (2, "b"), (None, "x"), (None, "x")]
    run("fourth", [(1, "changed")], full_refresh=True)
    assert collect_sorted_rows(table.read(), "concept_name") == [("changed",)]


def test_unmaterialized_model_is_view_over_materialized_parent(
    spark, warehouse, tmp_path
):
    for id, model in [
        ("staged", models.STAGE_PATIENTS),
        ("raw", models.PATIENT_DEMOGRAPHICS),
    ]:
        snapshot_dir = write_snapshot(tmp_path / id, raw_patients=[raw_patient(id)])
        ModelRun(warehouse, Snapshot(spark, snapshot_dir)).build(model)
    report = warehouse.analytics(models.PATIENT_DEMOGRAPHICS.table).read()
    assert collect_sorted_rows(report, "person_id") == [("staged",)]


def test_dependents_of_failed_model_are_skipped(spark, warehouse, tmp_path):
    snapshot_dir = write_snapshot(tmp_path / "snapshot", **SAMPLE_TABLES)
    (tmp_path / "snapshot" / "raw_patients.parquet").write_text(
        "made up: not a Parquet file"
    )
    results = ModelRun(warehouse, Snapshot(spark, snapshot_dir)).build_all()
    assert {
        name: r.status for name, r in results.items() if r.status is not Status.BUILT
    } == {
        "stage_patients": Status.FAILED,
        "build_person": Status.SKIPPED,
        "condition_by_gender": Status.SKIPPED,
        "patient_demographics": Status.SKIPPED,
        "patient_age_distribution": Status.SKIPPED,
    }
    with pytest.raises(ModelRunError):
        raise_unless_built(results)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.condition_summary, lambda row: -row["count"]),
        (queries.condition_prevalence, lambda row: -row.patient_count),
        (
            queries.condition_by_gender,
            lambda row: (row.gender is None, row.gender, -row["count"]),
        ),
        (queries.patient_age_distribution, lambda row: (row.age is None, row.age)),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, query, order):
    rows = query(spark, awkward_dir).collect()
    assert rows == sorted(rows, key=order)


def test_failure_counts_per_check_type(spark):
    df = create_small_dataframe(spark, zip([1, 1, 1, 2, 3, 3, None, None]), "x INT")
    parent_df = create_small_dataframe(spark, zip([2, 2, None]), "id INT")
    checks = [
        NotNull("x"),
        Unique("x"),
        AcceptedValues("x", (2, 3)),
        Relationship("x", "t", "id"),
    ]
    counts = count_failures(df, checks, {"t": parent_df}.get)
    failures = dict(collect_sorted_rows(counts, "check_name", "failures"))
    assert failures == {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 1,
        "relationships": 5,
    }


def test_check_report_flags_failures(built):
    report = run_checks(lambda table: built.analytics(table).read())
    assert len(report.results) == 24
    assert not report.passed
    not_null_failure = (
        "build_condition_occurrence",
        "condition_concept_id",
        "not_null",
        3,
        False,
    )
    assert not_null_failure in report.results


def test_publish_retries_once_and_isolates_table_failures(spark, built, tmp_path):
    remaining_failures = {models.PERSON: 1, models.CONCEPT: 2}

    class FlakyDestination(FolderDestination):
        def replace(self, model, df):
            if remaining_failures.get(model):
                remaining_failures[model] -= 1
                raise ConnectionError
            super().replace(model, df)

    destination = FlakyDestination(str(tmp_path))
    report = publish(built, destination)
    assert list(report.errors) == [models.CONCEPT.table]
    assert (len(report.rows), report.rows[models.PERSON.table]) == (9, 2)
    published_df = destination.read(spark, models.STAGE_CONDITIONS)
    assert collect_sorted_rows(published_df) == collect_sorted_rows(
        built.analytics(models.STAGE_CONDITIONS.table).read()
    )
    with pytest.raises(RuntimeError, match=models.CONCEPT.table):
        report.raise_on_failure()


def test_publishing_never_overwrites_the_warehouse(built):
    publish(built, FolderDestination(f"{built.root}/analytics"), [models.PERSON])
    assert built.analytics(models.PERSON.table).read().count() == 2


def test_publish_to_catalog_includes_table_and_column_comments(spark, built):
    spark.sql("CREATE DATABASE published")
    for _ in range(2):
        publish(
            built, CatalogDestination("published"), [models.PERSON]
        ).raise_on_failure()
    table_name = f"published.{models.PERSON.table}"
    assert spark.table(table_name).count() == 2
    assert spark.catalog.getTable(table_name).description == models.PERSON.description
    assert all(column.description for column in spark.catalog.listColumns(table_name))


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_failed_write_leaves_published_table_intact(spark, tmp_path, kind):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    destinations = {
        "folder": FolderDestination(str(tmp_path)),
        "catalog": CatalogDestination("kept"),
    }
    destination = destinations[kind]
    destination.replace(models.PERSON, spark.range(2))
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id < 8, id, raise_error('stopped')) AS other"
    )
    with pytest.raises(Exception, match="stopped"):
        destination.replace(models.PERSON, failing_df)
    assert collect_sorted_rows(destination.read(spark, models.PERSON), "id") == [
        (0,),
        (1,),
    ]
    destination.replace(models.PERSON, spark.range(2).filter("id > 5"))
    assert destination.read(spark, models.PERSON).isEmpty()


def test_large_condition_load_is_inserted_without_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    shuffle_record_counts = []
    original_append = Table.append

    def spy_append(table, df):
        written = original_append(table, df)
        shuffle_record_counts.append(
            sum(collect_with_metric(df, "shuffleRecordsWritten")[1])
        )
        return written

    def load_conditions(count):
        conditions = [raw_condition(f"c{n}", "p", "01") for n in range(count)]
        sources = Snapshot(
            spark, write_snapshot(tmp_path / str(count), raw_conditions=conditions)
        )
        selected_models = [models.STAGE_CONDITIONS, models.CONDITION_OCCURRENCE]
        results = raise_unless_built(
            ModelRun(warehouse, sources).build_all(selected_models)
        )
        return [result.rows_written for result in results.values()]

    monkeypatch.setattr(Table, "append", spy_append)
    with settings_applied(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert [load_conditions(1_000), load_conditions(3_000)] == [
            [1_000, 1_000],
            [2_000, 2_000],
        ]
    assert shuffle_record_counts == [0, 0]
