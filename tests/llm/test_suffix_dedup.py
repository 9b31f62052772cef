import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.suffix_dedup import remove_repeated_strings, sort_suffixes
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

COLUMNS = ("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")


def brute_force(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    counts = Counter(
        t[i : i + min_length] for _, t in texts for i in range(len(t) - min_length + 1)
    )
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = True
        num_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        yield doc_id, len(text), removed_mask.sum(), num_spans, np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def run_suffix_dedup(spark, rows, **options):
    return collect_multiset(
        remove_repeated_strings(make_documents_df(spark, rows), **options).selectExpr(
            *COLUMNS
        ),
        "*",
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"abababab", b"\xfe\x00"]), max_size=40),
    st.integers(8, 40),
)
def test_suffixes_are_sorted_and_share_a_pointer_only_if_equal(fragments, depth):
    text = b"".join(fragments)
    suffixes, pointers = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    prefix_entries = [
        (text[i : i + depth], pointers[i]) for i in suffixes if i + depth <= len(text)
    ]
    assert prefix_entries == sorted(prefix_entries)
    assert (
        len(set(prefix_entries))
        == len(dict(prefix_entries))
        == len({pointer for _, pointer in prefix_entries})
    )


@pytest.mark.usefixtures("either_route")
def test_matches_require_400_bytes_within_document_boundaries(spark):
    exact, short, split = (
        generate_text(n, 200).encode("ascii", "ignore").decode() for n in range(3)
    )
    rows = [
        *edge_case_rows(),
        *[(10, f"A{exact[:400]}B"), (11, f"CC{exact[:400]}D")],
        *[(12, f"A{short[:399]}B"), (13, f"CC{short[:399]}D")],
        *[(14, split[:300]), (15, split[300:600]), (16, split[:600])],
    ]
    actual = run_suffix_dedup(spark, rows, block_bytes=50_000)
    assert actual == Counter(brute_force(rows, 400))
    assert {row[0]: row[2] for row in actual if row[0] in range(10, 17) and row[2]} == {
        10: 400,
        11: 400,
    }


@pytest.mark.parametrize("crowded", [1, 8, 100_000])
def test_result_is_independent_of_hot_key_threshold(spark, crowded):
    rng = random.Random(2)
    fragments = ["ab", "é", "abcabcabc", "zzzzzzz"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(150)
    ]
    actual = run_suffix_dedup(
        spark, rows, length=30, crowded=crowded, block_bytes=4_000
    )
    assert actual == Counter(brute_force(rows, 30))


def test_handles_empty_input(spark):
    assert not run_suffix_dedup(spark, [])
