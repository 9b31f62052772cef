from collections import Counter

from chartloom.llm.quality_rules import clean_lines
from tests.llm.samples import (
    collect_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
MENU = "Home | News | Sport | Weather"


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_for_edge_cases_and_thresholds(spark):
    unique_words = [f"w{n}" for n in range(50)]
    rows = [
        *edge_case_rows(),
        (10, " ".join(unique_words)),
        (11, " ".join(unique_words[:49])),
        (12, " ".join(unique_words + ["x"] * 50)),
        (13, " ".join(unique_words + ["x"] * 51)),
        (14, "a <b>\n\n \n \na <b>\na <b>\r\na b\n"),
    ]
    expected = Counter((doc_id, *expected_metrics(text)) for doc_id, text, *_ in rows)
    assert (
        collect_multiset(
            clean_lines(make_documents_df(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_removes_bad_lines_and_rejects_documents_with_excessive_loss(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 120)
    bad_lines = [
        MENU,
        "» Read more",
        "All rights reserved.",
        "no end",
        "BUY!! NOW!! $$$.",
        "",
        first,
    ]
    rows = [
        (1, "\n".join([first, *bad_lines, second])),
        (2, "\n".join([first, generate_text(3, 60).replace(" ", " | ")])),
        (3, first),
    ]
    cleaned, lossy, short = (
        clean_lines(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert cleaned.kept and cleaned.clean_text == f"{first}\n{second}"
    violation_counts = (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    )
    assert violation_counts == (2, 1, 2)
    assert not lossy.kept and not lossy.base_failed and lossy.lost_share > 0.5
    assert not short.kept and short.lost_share == 0


def test_filtering_on_kept_adds_no_shuffle_python_udf_or_recomputation(spark, capsys):
    clean_lines(make_documents_df(spark, [(1, MENU)])).filter("kept").explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert plan.count("hash(") == 1


def test_handles_empty_input(spark):
    assert clean_lines(make_documents_df(spark, [])).count() == 0
