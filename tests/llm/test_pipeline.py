"""End-to-end pipeline tests with injected cases. The insults are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from chartloom.sources.scratch import materialize, create_small_dataframe
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_inputs(rows, labels):
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = create_small_dataframe(spark, labels, "doc_id BIGINT, toxic INT")
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    clean_rows = [(100 + n, generate_text(n, 200), f"s{n % 4}") for n in range(60)]
    injected_rows = [
        (
            200,
            f"{generate_text('rude', 50)} you pathetic idiot and worthless moron",
            "s0",
        ),
        (201, clean_rows[0][1], "s1"),
        (202, f"{clean_rows[1][1]} One more.", "s2"),
    ]
    input_dir = data_dir(
        [*edge_case_rows(), *clean_rows, *injected_rows],
        [(200, 1), (100, 0), (3, 0), (2**62, 0)],
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    columns = docs_df.columns
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, input_dir))
        results.append(docs_df.collect())

    input_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, _ = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert input_ids - non_toxic_ids == {200: 1}
    assert non_toxic_ids - exact_dedup_ids == {100: 1, 1: 1, 3: 1, None: 2}
    assert exact_dedup_ids - near_dedup_ids == {202: 1, 5: 1}
    assert mixed_ids.keys() < near_dedup_ids.keys() and max(mixed_ids.values()) == 3
    num_words = sum(len(split_words(row.text)) for row in results[-2])
    assert sum(piece.n_tokens for piece in results[-1]) == num_words


def test_all_stages_handle_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([], [])).count() == 0
