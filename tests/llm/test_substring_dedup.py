import math
import random
from collections import Counter

import pytest

from chartloom.llm.substring_dedup import find_difference_cover, remove_seen_passages
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force(rows, window_size):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        )

    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(t))
        for doc_id, t, *_ in rows
    ]
    min_ranks = {}
    for _, rank, words in docs:
        for _, ngram in enumerate_ngrams(words):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for doc_id, rank, words in docs:
        removed_positions = {
            i + n
            for i, ngram in enumerate_ngrams(words)
            if min_ranks[ngram] < rank
            for n in range(window_size)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(retained_words)


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_finds_perfect_difference_cover(period, size):
    cover = find_difference_cover(period)
    assert len(cover) == size
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_50_word_but_not_49_word_duplicates_at_every_offset(spark):
    rows = edge_case_rows()
    for shift in range(62):
        passage = generate_text(f"passage {shift}", 49 + shift % 2)
        rows.append((100 + shift, f"{'early ' * (shift % 5)}{passage} end"))
        rows.append((200 + shift, f"{'late ' * (shift // 2)}{passage}"))
    actual = collect_multiset(
        remove_seen_passages(make_documents_df(spark, rows), block_bytes=20_000),
        *COLUMNS,
    )
    assert actual == Counter(brute_force(rows, 50))
    assert Counter(row[2] for row in actual if 200 <= (row[0] or 0) < 300) == {
        0: 31,
        50: 31,
    }


@pytest.mark.usefixtures("either_route")
def test_heavily_overlapping_texts_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(120)
    ]
    result_df = remove_seen_passages(
        make_documents_df(spark, rows), window=11, block_bytes=2_000
    )
    assert collect_multiset(result_df, *COLUMNS) == Counter(brute_force(rows, 11))


def test_spans_report_removed_word_ranges(spark):
    result_df = remove_seen_passages(
        make_documents_df(spark, [(1, "a b c"), (2, "x a b c y a b c")]), window=3
    )
    assert [tuple(span) for span in result_df.filter("doc_id = 2").first().spans] == [
        (1, 4),
        (5, 8),
    ]


def test_handles_empty_input(spark):
    assert remove_seen_passages(make_documents_df(spark, [])).count() == 0
