from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.mixing import (
    CorpusMixer,
    MixConfig,
    allocate_capped_shares,
    allocate_sainte_lague,
)
from chartloom.llm.queries import build_cyclic_mix_config
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    split_words,
)

ROWS = [
    (n, "word " * (n % 40), "big" if n % 20 > 4 else f"s{n % 20 % 3}")
    for n in range(600)
]
RECIPE = MixConfig({"big": 2, "s0": 1, "s1": 6}, shards=4)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 40)), min_size=1),
    st.integers(0, 99),
)
def test_sainte_lague_matches_sequential_allocation(weights_and_caps, total):
    weights, caps = zip(*weights_and_caps)
    allocated = [0] * len(weights)
    total = min(total, sum(caps))
    for _ in range(total):
        eligible = [i for i in range(len(weights)) if allocated[i] < caps[i]]
        allocated[
            max(eligible, key=lambda i: Fraction(weights[i], 2 * allocated[i] + 1))
        ] += 1
    assert allocate_sainte_lague(weights, total, caps) == allocated


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(Fraction(120), [1, 2, 3, 0], [900, 65, 15, 900]) == [
        40,
        65,
        15,
        0,
    ]


def test_every_shard_preserves_source_proportions(spark):
    rows = CorpusMixer(make_documents_df(spark, ROWS)).selection(RECIPE).collect()
    shard_word_counts = Counter()
    usage_counts = Counter()
    for row in rows:
        assert row.taken == sum(piece.n_words for piece in row.pieces) <= 3 * row.size
        for shard, start, num_words in row.pieces:
            shard_word_counts[row.source, shard] += num_words
            usage_counts.update(
                (row.doc_id, (start + n) % row.size) for n in range(num_words)
            )

    targets = {row.source: (row.target, row.source_size) for row in rows}
    assert targets["s1"][0] == 3 * targets["s1"][1] and targets["s2"][0] == 0
    for source, (target, _) in targets.items():
        assert [shard_word_counts[source, n] for n in range(4)] == pytest.approx(
            [target / 4] * 4, abs=4
        )
        source_rows = [row for row in rows if row.source == source]
        repeat_counts = [
            usage_counts[row.doc_id, offset]
            for row in source_rows
            for offset in range(row.size)
        ]
        assert max(repeat_counts) - min(repeat_counts) <= 1


def test_selection_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_selection(docs_df, seed):
        return collect_multiset(
            CorpusMixer(docs_df, seed).selection(RECIPE), "doc_id", "taken"
        )

    baseline = collect_selection(make_documents_df(spark, ROWS), 1)
    assert baseline == collect_selection(
        make_documents_df(spark, ROWS[::-1]).repartition(3), 1
    )
    assert baseline != collect_selection(make_documents_df(spark, ROWS), 2)


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    mixer = CorpusMixer(docs_df)
    config = build_cyclic_mix_config(mixer)
    assert config.weights == {"": 1, "B": 2, "a": 3, "b": 1, "é": 2, None: 3}

    rows = mixer.selection(config).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    for source in config.weights:
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=1
        )

    mixed_df = mixer.documents(config)
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in rows for _ in range(row.copies)
    )


def test_handles_empty_input(spark):
    assert CorpusMixer(make_documents_df(spark, [])).selection(RECIPE).count() == 0
