"""Synthetic test documents and related helpers."""

import random
import re
import string
from collections import Counter

from pyspark.sql.functions import lit

from chartloom.sources.scratch import create_small_dataframe

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row size draw part key digest text_sha256 keep_id group_size block shard label score count "
    "copies copy cluster length node class_id leads n_words judged held_out _place _salt a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words)).rstrip(".")
        + "."
    )


def edge_case_rows():
    """Return (doc_id, text, source) rows with nulls, ties, duplicates and edge-case texts."""
    shared_text = generate_text("shared", 90)
    return [
        (1, shared_text, "a"),
        (1, shared_text, "a"),
        (2, shared_text.upper(), None),
        (2, generate_text("same id", 70), "a"),
        (None, shared_text, "b"),
        (None, generate_text("no id", 60), None),
        (None, None, None),
        (3, None, "b"),
        (4, "", ""),
        (5, " \t\r\n\x0b\x0c ", "é"),
        (-6, "no break\x85here \x1c\x00 😀 İSTANBUL x", "B"),
        (2**62, f"{generate_text('long', 30_000)}\n{shared_text}", "a"),
        (7, "x" * 5_000, "b"),
    ]


def make_documents_df(spark, rows, num_partitions=2):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding conflicting column names."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs_df = create_small_dataframe(
        spark, padded_rows, "doc_id BIGINT, text STRING, source STRING"
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return docs_df.coalesce(num_partitions).withColumns(
        extra_columns | {"lang": lit(None).cast("string")}
    )


def collect_multiset(df, *columns):
    """Collect the selected columns into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
