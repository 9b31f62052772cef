import itertools
import random
from collections import Counter

import pytest

from chartloom.llm.jaccard_join import JaccardJoin
from chartloom.llm.minhash import LshBanding
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def extract_ngrams(text):
    words = split_words(lower_ascii(text))
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def expected_links(rows):
    ngram_sets = [extract_ngrams(row[1]) for row in rows]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if (
            jaccard := overlap / (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap)
        ) >= 0.8:
            yield a, b, jaccard


def expected_clusters(rows):
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, b, _ in expected_links(rows):
        link_counts.update((a, b))
        merged = clusters[a] | clusters[b]
        for index in merged:
            clusters[index] = merged
    for index, row in enumerate(rows):
        ids = [
            rows[member][0] for member in clusters[index] if rows[member][0] is not None
        ]
        yield row[0], min(ids, default=None), link_counts[index], len(clusters[index])


def generate_near_duplicates():
    """Generate edited copies straddling the threshold, a similarity chain and unrelated texts."""
    rng = random.Random(3)
    original = generate_text("crowd", 150).split()
    chain = generate_text(4, 300).split()
    rows = [(1000 + n, generate_text(n, 40)) for n in range(20)]
    for n in range(60):
        edited = list(original)
        for index in rng.sample(range(150), n % 5):
            edited[index] = f"edit{n}"
        rows.append((100 + n, " ".join(edited)))
    return rows + [(500 - n, " ".join(chain[8 * n : 8 * n + 100])) for n in range(20)]


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.999, 160)
    assert banding == LshBanding(bands=23, rows=6)
    assert LshBanding(22, 6).recall(0.8) < 0.999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.8, 0.999, 2)


@pytest.mark.usefixtures("either_join")
def test_partitioning_group_into_cells_preserves_all_pairs(spark):
    rows = generate_near_duplicates()
    join = JaccardJoin(make_documents_df(spark, rows), cell_places=8)
    assert collect_multiset(join.classes(), *COLUMNS) == Counter(
        expected_clusters(rows)
    )

    unique_rows = list(
        {text: (doc_id, text) for doc_id, text in sorted(rows, reverse=True)}.values()
    )
    expected_pairs = [
        (*sorted((unique_rows[a][0], unique_rows[b][0])), jaccard)
        for a, b, jaccard in expected_links(unique_rows)
    ]
    assert collect_multiset(join.pairs(), "doc_id", "other_id", "jaccard") == Counter(
        expected_pairs
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_edge_cases_and_pair_at_exact_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    rows = [
        *edge_case_rows(),
        (20, " ".join(words)),
        (21, " ".join(words[:12])),
        (22, "w0 w1"),
    ]
    # Append another duplicate of a linked row last so it lands in a different partition.
    rows.append(rows[0])
    docs_df = make_documents_df(spark, rows)
    join = JaccardJoin(docs_df)
    expected = list(expected_clusters(rows))
    assert collect_multiset(join.classes(), *COLUMNS) == Counter(expected)
    assert (21, 20, 1, 2) in expected

    deduplicated_df = join.one_per_class()
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, 2, 2, None, 3, -6, 2**62, 7, 20, 22]
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(zip(expected_ids))


def test_finds_all_pairs_at_exact_threshold_in_large_input(spark):
    rows = [
        (2 * pair + side, " ".join(f"p{pair}w{n}" for n in range(length)))
        for pair in range(5_000)
        for side, length in enumerate((14, 12))
    ]
    join = JaccardJoin(make_documents_df(spark, rows))
    assert collect_multiset(join.pairs(), "jaccard") == {(0.8,): 5_000}


def test_handles_empty_input(spark):
    assert JaccardJoin(make_documents_df(spark, [])).classes().count() == 0
