import itertools
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from chartloom.llm.packing import pack_best_fit, pack_sequences
from chartloom.llm.queries import packed_sequences
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)

PIECES = st.lists(st.tuples(st.integers(1, 10), st.integers(1, 2), st.integers(0, 2)))


def validate_and_group_sequences(pieces, capacity):
    """Group non-empty pieces by sequence, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(
        (p for p in pieces if p.n_tokens), key=lambda piece: piece.offset
    ):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        offsets = list(
            itertools.accumulate((piece.n_tokens for piece in sequence), initial=0)
        )
        assert [piece.offset for piece in sequence] == offsets[:-1] and offsets[
            -1
        ] <= capacity
    return list(sequences.values())


@settings(deadline=None, database=None)
@given(PIECES, st.integers(1, 3))
def test_best_fit_assigns_each_piece_to_fullest_compatible_bin(pieces, max_per_source):
    bins = []
    for piece, placement in zip(
        pieces, pack_best_fit(pieces, 10, max_per_source), strict=True
    ):
        size, source, cluster = piece
        candidates = [
            (bin_index, used)
            for bin_index, bin_pieces in enumerate([*bins, []])
            if (used := sum(other[0] for other in bin_pieces)) + size <= 10
            and sum(other[1] == source for other in bin_pieces) < max_per_source
            and not any(other[2] & cluster for other in bin_pieces)
        ]
        assert placement == max(candidates, key=lambda candidate: candidate[1])
        bins += [[]] * (placement[0] == len(bins))
        bins[placement[0]].append(piece)


def test_skewed_input_packs_densely_within_source_and_cluster_limits(spark):
    rows = [(n, None, "big" if n % 3 == 1 else f"s{n % 11}") for n in range(3000)]
    options = {
        "capacity": 100,
        "per_source": 2,
        "tokens": expr("pmod(hash(doc_id), 80) + 1"),
        "cluster": expr("if(doc_id % 3 = 0, 'crowd', NULL)"),
        "group_pieces": 800,
    }
    pieces = pack_sequences(make_documents_df(spark, rows), **options).collect()
    sequences = validate_and_group_sequences(pieces, 100)
    assert sorted(piece.doc_id for piece in pieces) == list(range(3000))
    for sequence in sequences:
        assert sum(piece.doc_id % 3 == 0 for piece in sequence) <= 1
        assert max(Counter(piece.source for piece in sequence).values()) <= 2
    assert sum(piece.n_tokens for piece in pieces) > 0.85 * 100 * len(sequences)
    assert set(pieces) == set(
        pack_sequences(make_documents_df(spark, rows[::-1], 1), **options).collect()
    )


def test_preserves_edge_case_tokens_and_separates_duplicates(spark):
    rows = edge_case_rows() + [(9, "again and again", "a")] * 5000
    pieces = pack_sequences(make_documents_df(spark, rows)).collect()
    expected, actual = Counter(), Counter()
    for doc_id, text, _ in rows:
        expected[doc_id] += len(split_words(text))
    for piece in pieces:
        actual[piece.doc_id] += piece.n_tokens
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
    assert dict(actual) == dict(expected)
    assert sorted(p.first_token for p in pieces if p.doc_id == 2**62) == [
        *range(0, 30_090, 2048)
    ]
    assert sorted(piece.copy for piece in pieces if piece.doc_id == 9) == list(
        range(5000)
    )
    for sequence in validate_and_group_sequences(pieces, 2048):
        assert sum(piece.doc_id == 9 for piece in sequence) <= 1


def test_query_separates_near_duplicates_regardless_of_doc_id(spark, tmp_path):
    rows = [(n, f"{generate_text('a', 100)} {n}", "a") for n in range(3)]
    rows += [
        (None, f"{generate_text(source, 100)} {n}", source)
        for source in "bc"
        for n in range(3)
    ]
    rows += [
        (0, generate_text("d", 101), "d"),
        (7, generate_text("d", 101).upper(), "d"),
        (8, None, "e"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = packed_sequences(spark, str(tmp_path)).collect()

    sources = [
        "".join(sorted(p.source for p in sequence))
        for sequence in validate_and_group_sequences(pieces, 2048)
    ]
    assert sorted(sources) == ["abc", "abcd", "abcd"]
    expected_lengths = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert (
        Counter((piece.doc_id, piece.n_tokens) for piece in pieces) == expected_lengths
    )


def test_handles_empty_input(spark):
    assert pack_sequences(make_documents_df(spark, [])).count() == 0
