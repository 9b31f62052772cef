"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from chartloom.catalog import discover_queries
from chartloom.models import definitions as models
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import latest_conditions
from chartloom.operators.resources import split_bundles
from chartloom.plans.loading import RawLoad
from chartloom.plans.merges import MergedTable
from chartloom.sources.snapshot import RECENT_LOADS_FROM, Snapshot, split_by_load_date
from tests.builders import NOON


@pytest.fixture
def read(spark, awkward_dir):
    return Snapshot(spark, awkward_dir).read


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "model", [m for m in models.MODELS if m.input_key], ids=lambda m: m.name
)
def test_staging_and_clinical_models_do_not_shuffle(read, plan_of, model):
    assert "Exchange" not in plan_of(models.derive_model(model, read))


def test_report_prunes_unused_raw_columns(read, plan_of):
    plan = plan_of(models.derive_model(models.CONDITION_BY_GENDER, read))
    assert set(
        re.findall(r"ReadSchema: struct<(.*)>", plan.replace(":string", ""))
    ) == {
        "code_coding,subject_reference",
        "id,gender",
        "concept_name,concept_code",
    }


def test_gender_report_omits_aggregations_used_only_by_other_reports(read, plan_of):
    plan = plan_of(models.derive_model(models.CONDITION_BY_GENDER, read))
    assert "Window" not in plan and "patient_count" not in plan


def test_split_bundles_avoids_shuffles_and_python_udfs(read, plan_of):
    plan = plan_of(split_bundles(read("bundle_files")))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("parseJson") == 1


def test_latest_conditions_pushes_down_filter_and_partially_deduplicates_before_shuffle(
    read, plan_of
):
    _, recent_df = split_by_load_date(read("raw_conditions"), RECENT_LOADS_FROM)
    plan = plan_of(latest_conditions(recent_df, "code").filter("code IS NOT NULL"))
    assert "GreaterThanOrEqual(load_date" in plan
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)
    assert plan.count("parseJson") == 1


def test_raw_load_prunes_partitions_by_batch_and_resource_type(
    read, plan_of, warehouse
):
    warehouse.landing_zone.replace(read("landed_objects"))
    plan = plan_of(RawLoad(warehouse, ["007"]).rows("patient", NOON.date()))
    assert re.search(r"PartitionFilters: .*batch_name#\d+ = 007", plan)
    assert re.search(r"PartitionFilters: .*resource_type#\d+ = patient", plan)
    assert "Exchange" not in plan


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_shuffles_each_side_once(spark, plan_of):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key")
    plan = plan_of(Lookup(spark.range(900).toDF("key"), "key").join(df))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "orphan_conditions",
        "top_conditions_by_onset_age",
        "yearly_incidence",
        "condition_plausibility",
    ],
)
def test_join_to_large_patient_table_scans_conditions_once(
    spark, awkward_dir, plan_of, name
):
    assert (
        plan_of(discover_queries()[name](spark, awkward_dir)).count(
            "subject_reference:string"
        )
        == 1
    )


def test_completed_batch_filter_is_pushed_down_to_all_three_scans(
    spark, awkward_dir, plan_of
):
    plan = plan_of(discover_queries()["pending_batches"](spark, awkward_dir))
    assert plan.count("Not(EqualTo(batch_name,007))") == 3


def test_merged_table_resolves_only_changed_keys(read, plan_of, warehouse):
    merged_table = MergedTable(
        warehouse, "t", "id", lambda df: df.distinct(), settle_share=9
    )
    for _ in range(2):
        merged_table.merge(read("raw_patients").select("id"))
    plan = plan_of(merged_table.read())
    assert "BroadcastHashJoin LeftSemi" in plan and "BroadcastHashJoin LeftAnti" in plan
