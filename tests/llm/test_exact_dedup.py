import hashlib
from collections import Counter, defaultdict

import pytest

from chartloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
)

HOT_KEY_ROWS = [
    (100 + n, "Ünïcode COPY" if n % 2 else "Ünïcode copy", "a") for n in range(40)
]
ROWS = [
    *edge_case_rows(),
    *HOT_KEY_ROWS,
    HOT_KEY_ROWS[-1],
    (None, "Ünïcode copy", "a"),
    (99, "ünïcode copy", "a"),
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected_dedup_rows(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, digest


@pytest.mark.parametrize("counters", [1, 3, 10_000])
def test_duplicate_flags_are_independent_of_hot_key_detection(spark, counters):
    assert collect_multiset(
        mark_exact_duplicates(make_documents_df(spark, ROWS), counters), *COLUMNS
    ) == Counter(expected_dedup_rows(ROWS))


def test_drop_duplicates_preserves_all_columns(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, counters=3)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in expected_dedup_rows(ROWS) if row[3]
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    mark_exact_duplicates(make_documents_df(spark, ROWS)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).count() == 0
