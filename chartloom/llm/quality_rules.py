"""Rule-based quality filtering: drop non-prose lines, then flag documents that lose too much text.

All rules are row-level expressions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from chartloom.llm import corpus
from chartloom.llm.corpus import bind_once

LINE_FAULT_TYPES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…:]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
_NOISE_PATTERN = r"[!?]{2,}|[#*$%&<>^~=]+"
_MENU_SEPARATOR_PATTERN = r"[|•·]|\s[>»›]\s"
# Prefilter: most lines have no noise or separators, and one character class is much faster to test.
_SPECIAL_CHAR_PATTERN = r"[!?#*$%&<>^~=|•·»›]"

# Lines consisting only of one of these phrases are site navigation links.
MENU_ITEMS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Short lines containing one of these phrases are boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Line-level and document-level quality thresholds."""

    separators_per_word: float = 0.2
    noise_per_word: float = 0.3
    notice_chars: int = 200
    min_words: int = 50
    repeated_percent: int = 50
    lost_share: float = 0.5

    def fault(self, line: Column) -> Column:
        """Return the first of `LINE_FAULT_TYPES` that applies to the line, or null if none does."""
        return bind_once(
            line.rlike(_SPECIAL_CHAR_PATTERN),
            lambda has_special_chars: self._fault(line, has_special_chars),
        )

    def _fault(self, line: Column, has_special_chars: Column) -> Column:
        def exceeds_density(pattern: str, max_per_word: float) -> Column:
            n_matches = regexp_count(line, lit(pattern))
            return has_special_chars & (
                n_matches > max_per_word * corpus.word_count(line)
            )

        is_menu = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_ITEMS)})\W*$")
        is_boilerplate = (length(line) <= self.notice_chars) & line.rlike(
            f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
        )
        has_sentence = line.endswith(".") | line.rlike(_SENTENCE_END_PATTERN)
        return (
            when(
                is_menu
                | exceeds_density(_MENU_SEPARATOR_PATTERN, self.separators_per_word),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(
                ~has_sentence | exceeds_density(_NOISE_PATTERN, self.noise_per_word),
                "punctuation",
            )
        )


def clean_lines(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove low-quality, duplicate and blank lines, and flag which documents to keep.

    Returns one row per input row with `doc_id` and:

    - Input metrics: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier
      line), `n_repeat_words` (words in a repeated trigram), and `base_failed` (the input is too
      short or too repetitive).
    - Cleaning results: `clean_text`, the number of distinct lines removed for each of
      `LINE_FAULT_TYPES`, `lost_share` (the fraction of line characters removed), and `kept` (that
      fraction is within the threshold and `base_failed` is false).

    A null text is treated as empty: nothing is removed, but it fails the minimum word count. Texts
    are never truncated. Rows are evaluated independently, even with null or duplicate IDs. Other
    columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))
    # Generators stop Spark from recomputing these metrics for each field or filter that uses them.
    metrics_df = (
        docs.select(corpus.doc_id(), corpus.text())
        .select(
            "*", inline(array(bind_once(corpus.words(text), _compute_word_metrics)))
        )
        .select(
            "*",
            inline(
                array(
                    bind_once(
                        lines,
                        lambda bound_lines: _compute_line_metrics(
                            bound_lines, thresholds
                        ),
                    )
                )
            ),
        )
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > thresholds.repeated_percent * n_words
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    valid_lines = F.filter("judged", lambda line: line["fault"].isNull())["line"]
    removed_fraction = zeroifnull(
        1 - try_divide(_count_chars(valid_lines), "line_chars")
    )
    return metrics_df.select(
        "doc_id",
        n_words,
        "word_chars",
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (removed_fraction <= thresholds.lost_share)).alias("kept"),
        *[
            _count_lines_with_fault(fault).alias(f"n_{fault}_lines")
            for fault in LINE_FAULT_TYPES
        ],
        removed_fraction.alias("lost_share"),
        array_join(valid_lines, "\n").alias("clean_text"),
    )


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        _array_size(words).alias("n_words"),
        _count_chars(words).alias("word_chars"),
        _count_words_in_repeats(words).alias("n_repeat_words"),
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Integers sort much faster than strings, so only trigrams with matching hashes are compared.
    """

    def pack_hash_and_position(word: Column, pos: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("bigint"), 32)
            + pos
        )

    def get_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, pos + 1, 3), " ").alias("words"), pos.alias("at")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_duplicate_items(
        transform(start_words, pack_hash_and_position),
        lambda packed: shiftright(packed, 32),
    )
    starts = _filter_duplicate_items(
        transform(candidates, get_trigram), lambda trigram: trigram["words"]
    )["at"]
    covered_positions = flatten(
        transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return _array_size(array_distinct(covered_positions))


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, pos: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, pos + step)) for step in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, matches_neighbor)

    return bind_once(sort_array(items), filter_adjacent_duplicates)


def _compute_line_metrics(lines: Column, thresholds: QualityThresholds) -> Column:
    distinct_lines = array_distinct(lines)
    classified_lines = transform(
        distinct_lines,
        lambda line: struct(line.alias("line"), thresholds.fault(line).alias("fault")),
    )
    return struct(
        (_array_size(lines) - _array_size(distinct_lines)).alias("n_dup_lines"),
        _count_chars(lines).alias("line_chars"),
        classified_lines.alias("judged"),
    )


def _count_lines_with_fault(fault: str) -> Column:
    return _array_size(F.filter("judged", lambda line: line["fault"] == fault))


def _array_size(items: Column) -> Column:
    return size(items).cast("bigint")


def _count_chars(strings: Column) -> Column:
    return length(array_join(strings, "")).cast("bigint")
