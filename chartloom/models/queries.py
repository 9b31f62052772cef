"""Standalone queries for each model, plus queries that run, check and publish all ten.

A query reads the source tables in `data`, writes its tables to `output_dir` (scratch space by
default) and returns the stored result. Upstream models not yet materialized in `output_dir` are
treated as views, so a single report reads only the raw columns that it needs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from chartloom.models import definitions as models
from chartloom.models.definitions import MODELS_BY_TABLE, MODELS, Model, derive_model
from chartloom.models.measurements import Observations
from chartloom.models.visits import build_visit_occurrences
from chartloom.operators.projection import union_all
from chartloom.plans.attempts import map_concurrently
from chartloom.plans.build import ModelRun, raise_unless_built
from chartloom.plans.data_checks import run_checks
from chartloom.plans.publish import FolderDestination, publish
from chartloom.sources.scratch import new_scratch_path, create_small_dataframe
from chartloom.sources.snapshot import (
    RECENT_LOADS_FROM,
    OverlaySources,
    Data,
    PointInTimeSources,
    Sources,
    open_sources,
    resolve_report_date,
)
from chartloom.sources.vocabulary_file import VocabularyRecords
from chartloom.sources.warehouse import Warehouse, stored

logger = logging.getLogger(__name__)


def stage_patients(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Stage patients with standardized column names and types."""
    return _rebuild_model(models.STAGE_PATIENTS, spark, data, output_dir)


def stage_conditions(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Stage conditions with timezone-naive timestamps and unprefixed patient and encounter ids."""
    return _rebuild_model(models.STAGE_CONDITIONS, spark, data, output_dir)


def build_person(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Build the OMOP person table."""
    return _rebuild_model(models.PERSON, spark, data, output_dir)


def build_condition_occurrence(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Build the OMOP condition occurrence table."""
    return _rebuild_model(models.CONDITION_OCCURRENCE, spark, data, output_dir)


def build_concept(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Build the OMOP concept table from the vocabulary, parsing its validity dates."""
    return _rebuild_model(models.CONCEPT, spark, data, output_dir)


def build_visit_occurrence(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Build the OMOP visit occurrence table from the encounters in the inbox."""
    visits = build_visit_occurrences(open_sources(spark, data).read("bundle_files"))
    return stored(visits, "visit_occurrence", output_dir)


def build_measurement(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Build the OMOP measurement table from visit file observations; quarantine malformed files."""
    sources = open_sources(spark, data)
    warehouse = Warehouse(spark, output_dir)
    observations = Observations(sources.read("visit_files"))
    quarantine = warehouse.quarantine("broken_visit_files")
    if malformed_count := quarantine.replace(observations.broken_files()):
        logger.warning(
            "%d visit files are no JSON object; see %s",
            malformed_count,
            quarantine.path,
        )
    return stored(
        observations.measurements(sources.read("concept")),
        "measurement",
        warehouse.root,
    )


def condition_summary(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Count occurrences per condition code, sorted by count descending."""
    return _rebuild_model(models.CONDITION_SUMMARY, spark, data, output_dir)


def condition_prevalence(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Count distinct patients and occurrences per code, sorted by patient count descending."""
    return _rebuild_model(models.CONDITION_PREVALENCE, spark, data, output_dir)


def condition_by_gender(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Count occurrences of each code by patient gender."""
    return _rebuild_model(models.CONDITION_BY_GENDER, spark, data, output_dir)


def patient_demographics(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return each person's gender, birth year and age."""
    as_of = resolve_report_date(spark, data, as_of)
    return _rebuild_model(models.PATIENT_DEMOGRAPHICS, spark, data, output_dir, as_of)


def patient_age_distribution(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Count persons by age, sorted by age ascending."""
    as_of = resolve_report_date(spark, data, as_of)
    return _rebuild_model(
        models.PATIENT_AGE_DISTRIBUTION, spark, data, output_dir, as_of
    )


def person_insert_new(
    spark: SparkSession, data: Data, cutoff_date: date = RECENT_LOADS_FROM
) -> DataFrame:
    """Return persons after two insert-only runs, before and after the recent loads."""
    sources = open_sources(spark, data)
    snapshots = [PointInTimeSources(sources, cutoff_date), sources]
    return _run_incremental_models(
        spark, [models.STAGE_PATIENTS, models.PERSON], snapshots
    )


def condition_occurrence_insert_new(
    spark: SparkSession, data: Data, cutoff_date: date = RECENT_LOADS_FROM
) -> DataFrame:
    """Return occurrences after two insert-only runs, before and after the recent loads."""
    sources = open_sources(spark, data)
    snapshots = [PointInTimeSources(sources, cutoff_date), sources]
    return _run_incremental_models(
        spark, [models.STAGE_CONDITIONS, models.CONDITION_OCCURRENCE], snapshots
    )


def concept_insert_new(spark: SparkSession, data: Data) -> DataFrame:
    """Return concepts after two insert-only runs, on the current and next vocabulary releases."""
    sources = open_sources(spark, data)
    return _run_incremental_models(
        spark, [models.CONCEPT], [sources, _with_next_release(sources)]
    )


def models_full_refresh(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild all ten models and count the rows and distinct keys of each."""
    as_of = resolve_report_date(spark, data, as_of)
    warehouse = _rebuild_all_models(
        Warehouse(spark, output_dir), open_sources(spark, data), as_of
    )

    def count_rows_and_keys(model: Model) -> DataFrame:
        df = warehouse.analytics(model.table).read()
        return df.selectExpr(
            "count(*) AS row_count", f"count(DISTINCT {model.key}) AS distinct_keys"
        )

    return _measure_each_model(spark, count_rows_and_keys)


def models_incremental_run(
    spark: SparkSession,
    data: Data,
    cutoff_date: date = RECENT_LOADS_FROM,
    as_of: date | None = None,
) -> DataFrame:
    """Count each model's rows before and after an incremental run.

    The run adds the recent loads and the next vocabulary release.
    """
    as_of = resolve_report_date(spark, data, as_of)
    sources = open_sources(spark, data)
    warehouse = _rebuild_all_models(
        Warehouse(spark), PointInTimeSources(sources, cutoff_date), as_of
    )

    def count_rows(model: Model) -> DataFrame:
        return warehouse.analytics(model.table).read().groupBy().count()

    initial_counts = _measure_each_model(spark, count_rows).collect()
    before_df = create_small_dataframe(
        spark, initial_counts, "model STRING, rows_before BIGINT"
    )
    raise_unless_built(
        ModelRun(warehouse, _with_next_release(sources), as_of=as_of).build_all()
    )
    return before_df.join(
        _measure_each_model(spark, count_rows).toDF("model", "rows_after"), "model"
    )


def run_data_checks(spark: SparkSession, data: Data) -> DataFrame:
    """Return failure counts for the 24 data quality checks on the staging and clinical tables."""
    sources = open_sources(spark, data)
    report = run_checks(
        lambda table: derive_model(MODELS_BY_TABLE[table], sources.read)
    )
    schema = "model STRING, column_name STRING, check_name STRING, failures BIGINT, passed BOOLEAN"
    return create_small_dataframe(spark, report.results, schema)


def publish_tables(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the ten models twice, then reconcile each published table against its source."""
    as_of = resolve_report_date(spark, data, as_of)
    warehouse = _rebuild_all_models(Warehouse(spark), open_sources(spark, data), as_of)
    destination = FolderDestination(output_dir or new_scratch_path(spark, "published"))
    for _ in range(2):
        publish(warehouse, destination).raise_on_failure()

    def reconcile(model: Model) -> DataFrame:
        source_df = warehouse.analytics(model.table).read()
        published_df = destination.read(spark, model)
        return published_df.agg(
            count("*").alias("published_rows"),
            lit(len(published_df.columns)).alias("published_columns"),
            sum(count_if(isnull(name)) for name in published_df.columns).alias(
                "null_cells"
            ),
        ).select(source_df.groupBy().count().scalar().alias("source_rows"), "*")

    return _measure_each_model(spark, reconcile)


def _rebuild_model(
    model: Model,
    spark: SparkSession,
    data: Data,
    output_dir: str | None,
    as_of: date | None = None,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    ModelRun(
        warehouse, open_sources(spark, data), full_refresh=True, as_of=as_of
    ).build(model)
    return model.in_order(warehouse.analytics(model.table).read())


def _rebuild_all_models(
    warehouse: Warehouse, sources: Sources, as_of: date
) -> Warehouse:
    raise_unless_built(
        ModelRun(warehouse, sources, full_refresh=True, as_of=as_of).build_all()
    )
    return warehouse


def _run_incremental_models(
    spark: SparkSession, model_chain: Sequence[Model], snapshots: Sequence[Sources]
) -> DataFrame:
    """Run the models incrementally on each source snapshot and return the last model's table."""
    warehouse = Warehouse(spark)
    for run_no, sources in enumerate(snapshots, 1):
        run = ModelRun(warehouse, sources, audit_columns={"run_no": run_no})
        raise_unless_built(run.build_all(model_chain))
    return warehouse.analytics(model_chain[-1].table).read()


def _measure_each_model(
    spark: SparkSession, compute_metrics: Callable[[Model], DataFrame]
) -> DataFrame:
    return union_all(
        future.result().select(lit(model.name).alias("model"), "*")
        for model, future in map_concurrently(spark, compute_metrics, MODELS).items()
    )


def _with_next_release(sources: Sources) -> Sources:
    release = VocabularyRecords.from_numbered_lines(sources.read("concept_csv"))
    return OverlaySources(sources, {"concept": release.accepted()})
