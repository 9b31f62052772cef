"""Validate query results on the sample tables against reference SQL and held-out labels."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from chartloom.llm import queries
from chartloom.llm.corpus import read_labels
from chartloom.llm.sql import get_sql_statements
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(get_sql_statements()))
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(get_sql_statements()[name]))
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_both_classes_on_held_out_data(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    held_out_df = query(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_labels(spark, data_dir, label), "doc_id")
    positive_rates = dict(labelled_df.groupBy("label").avg("predicted").collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.9


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rule_results_df = queries.rule_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = rule_results_df.join(
        read_labels(spark, data_dir, "quality"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("label").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99
