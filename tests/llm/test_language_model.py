import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from chartloom.llm.language_model import BOUNDARY, score_texts
from tests.llm.samples import (
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)


class ReferencePPMModel:
    """Byte-level reference implementation of prediction by partial matching (PPM)."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for backoff in range(order + 1):
                    self.after[context[backoff:]][byte] += 1

    def steps(self, text):
        data = (
            bytes([BOUNDARY] * self.order)
            + lower_ascii(text).encode()
            + bytes([BOUNDARY])
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context, byte):
        escape_prob, excluded = 1, set()
        for backoff in range(self.order + 1):
            counts = {
                b: n
                for b, n in self.after[context[backoff:]].items()
                if b not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= 0.5 * len(counts) / sum(counts.values())
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def expected_rows(rows, order):
    training_texts = [text for _, text, source in rows if source != "b"]
    model = ReferencePPMModel(training_texts, order)
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for _, text, source in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        num_known = sum(map(bool, frequencies))
        yield source == "b", len(frequencies), num_known, counts.total(), round(
            base_score, 6
        ), model.score(text)


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePPMModel([generate_text(1, 300)], 3)
    for context in (b"ba ", b"q a", b"qqq"):
        assert sum(model.chance(context, byte) for byte in range(256)) == pytest.approx(
            1
        )


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_model(spark, order):
    rows = [*edge_case_rows(), (8, "Q? never seen: ÿ ba de QQ baQ", "b")]
    scored_df = score_texts(
        make_documents_df(spark, rows), col("source") == "b", order, block_bytes=30_000
    )
    columns = [
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "round(base_score, 6)",
        "score",
    ]
    actual = sorted(map(tuple, scored_df.selectExpr(*columns).collect()))
    assert actual == [pytest.approx(row) for row in sorted(expected_rows(rows, order))]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_rows = score_texts(
        make_documents_df(spark, [(1, "some text"), (2, None)]), lit(True)
    ).collect()
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx([8, 8])
    assert {(row.n_known, row.train_tokens) for row in scored_rows} == {(0, 0)}


def test_handles_empty_input(spark):
    assert score_texts(make_documents_df(spark, []), lit(False)).count() == 0
