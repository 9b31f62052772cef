"""Toxicity tests. The insults and their obfuscated variants are synthetic test data."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit, unhex

from chartloom.llm.folding import fold
from chartloom.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    ToxicityModel,
    _drop_near_duplicates,
)
from chartloom.sources.scratch import create_small_dataframe
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"


@pytest.mark.parametrize(
    "disguised",
    [
        "LOSER",
        "l0s3r",
        "1o$er!!",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo​ser",
        "«loser»",
        "@loser$$$",
    ],
)
def test_fold_normalizes_obfuscated_words(disguised):
    assert fold(disguised) == fold("loser")


def test_fold_preserves_numbers_and_accents():
    assert fold("Pay 455,\tpère") == "pay 455 père"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("trash, trash", 2),
        ("trashy mistrash", 0),
        ("the trash can", 0),
        ("trash can trash", 1),
        ("idiotic", 2),
        ("trash talk", 3),
    ],
)
def test_matcher_handles_terms_stems_and_exceptions(text, weight):
    matcher = LexiconMatcher({"trash": 1, "idiot*": 2, "trash talk": 3}, ["trash can"])
    assert matcher.density(text) == weight / (len(text.split()) + 100)


def test_empty_lexicon_matches_nothing():
    assert LexiconMatcher({}, []).density("anything") == 0


@pytest.mark.usefixtures("either_join")
def test_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    def generate_sample(doc_id):
        insults = [
            f"grok{'aeiou'[(doc_id + n) % 5]}" for n in range(4 * (doc_id % 8 == 0))
        ]
        return " ".join([generate_text(doc_id, 150), *insults])

    duplicated_text = (
        f"{generate_text('copied', 80)} quince medlar damson groka groke groki"
    )
    rows = [(n, generate_sample(n)) for n in range(400)] + [
        (1000 + n, f"{duplicated_text} {n}") for n in range(300)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 1000)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (8, 0),
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, rows),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )

    held_out = [(n, generate_sample(n)) for n in range(400, 600)]
    held_out += [(601, "quince medlar damson"), (608, "such grokish grokery")]
    non_toxic_df = model.harmless(make_documents_df(spark, held_out), 0.3)
    assert collect_multiset(non_toxic_df, "doc_id") == Counter(
        (n,) for n, _ in held_out if n % 8
    )


@pytest.mark.usefixtures("either_join")
def test_deduplication_retains_examples_that_only_share_a_passage(spark):
    distinct_rows = [
        (0, f"{generate_text('passage', 100)} {generate_text(n, 30)}")
        for n in range(100)
    ]
    near_duplicates = [
        (label, f"{generate_text('copied', 100)} {n}")
        for n in range(20)
        for label in (0, 1)
    ]
    labelled_df = create_small_dataframe(
        spark, distinct_rows * 2 + near_duplicates, "label INT, text STRING"
    )
    deduplicated = collect_multiset(_drop_near_duplicates(labelled_df), "label", "text")

    assert deduplicated.total() == 102
    representatives = deduplicated - Counter(
        (label, fold(text)) for label, text in distinct_rows
    )
    assert sorted(label for label, _ in representatives.elements()) == [0, 1]
    assert representatives.keys() <= {
        (label, fold(text)) for label, text in near_duplicates
    }


def test_learns_all_toxic_terms_in_large_vocabulary(spark):
    rng = random.Random(0)
    words = [
        fold("".join(rng.choices(string.ascii_lowercase, k=9))) for _ in range(20_000)
    ]
    benign_words = words[:10_000]
    toxic_words = words[10_000:]
    rows = [
        (n, " ".join(rng.sample(toxic_words if n < 10 else benign_words, 10_000)))
        for n in range(50)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 10)) for n in range(50)], LABEL_SCHEMA
    )
    learned_terms = ToxicityModel.fit(
        make_documents_df(spark, rows), labels_df, Lexicon({})
    ).lexicon.terms

    expected = {
        *toxic_words,
        *(f"{word[:length]}*" for word in toxic_words for length in range(4, 9)),
    }
    expected -= {f"{word[:length]}*" for word in benign_words for length in range(4, 9)}
    assert len(expected - learned_terms.keys()) == 0
    assert learned_terms.keys().isdisjoint(benign_words)


def test_uses_length_normalized_default_lexicon_scores_without_labels(spark):
    model = ToxicityModel.fit(
        make_documents_df(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    insult = "you stup1d m0ron"
    rows = [*edge_case_rows(), (20, insult), (21, f"{generate_text(1, 5000)} {insult}")]
    docs_df = make_documents_df(spark, rows)
    scored_rows = model.scores(docs_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert [row.doc_id for row in scored_rows if not 0 < row.score < 0.3] == [20]
    assert model.harmless(docs_df, 0.3).columns == docs_df.columns
    assert model.scores(make_documents_df(spark, [])).count() == 0


def test_treats_invalid_utf8_bytes_as_punctuation(spark):
    # Deliberately corrupt the text with an invalid UTF-8 byte.
    text = concat(lit("idiot"), unhex(lit("ff")).cast("string"))
    assert spark.range(1).select(Lexicon().density(text)).first()[0] == 1 / 101
