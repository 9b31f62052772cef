"""Test seeding the vocabulary from a CSV file. The malformed records are synthetic."""

import csv
import io
import random

import pytest

from chartloom.plans.seed import SeedReport, get_rejected_records_table, seed
from chartloom.sources.vocabulary_file import VocabularyRecords
from tests.builders import CSV_HEADER, collect_sorted_rows


def read(spark, path, lines, separator=","):
    path.write_text("\r\n".join(lines), "utf-8")
    return VocabularyRecords.from_file(spark, str(path), separator)


def test_records_are_accepted_or_rejected_with_reason(spark, warehouse, tmp_path):
    valid_lines = [
        '5000000000,"Fièvre, ""A\\B"" ",Condition,V,5" tall,"",007,20190229,1,',
        ",,,,,,,,,",
    ]
    invalid_lines = {
        "1,a,b": "wrong number of fields",
        "1,,,,,,,,,,": "wrong number of fields",
        " ": "wrong number of fields",
        '1,,,,,,,,,"cut off': "unbalanced quotes",
        '1,"a"b,,,,,,,,': "unbalanced quotes",
        "-1,,,,,,,,,": "bad concept_id",
        "9223372036854775808,,,,,,,,,": "bad concept_id",
        "1,,,,,,,2002-01-31,,": "bad valid_start_date",
        "1,,,,,,,,209912310,": "bad valid_end_date",
    }
    records = read(
        spark, tmp_path / "v.csv", [CSV_HEADER, *valid_lines, "", *invalid_lines]
    )
    assert seed(warehouse, records) == SeedReport(len(valid_lines), len(invalid_lines))
    expected_name = 'Fièvre, "A\\B" '
    assert collect_sorted_rows(warehouse.read("concept")) == [
        (
            5000000000,
            expected_name,
            "Condition",
            "V",
            '5" tall',
            None,
            "007",
            20190229,
            1,
            None,
        ),
        (None,) * 10,
    ]
    assert (
        dict(collect_sorted_rows(get_rejected_records_table(warehouse).read()))
        == invalid_lines
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_round_trips_through_csv(spark, tmp_path, quoting):
    rng = random.Random(quoting)

    def generate_text():
        return "".join(rng.choices('a",\\ \t#é😀', k=rng.randrange(5))) or None

    concepts = [
        (id, *(generate_text() for _ in range(6)), None, 20991231, generate_text())
        for id in range(2_000)
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer, quoting=quoting).writerows(concepts)
    records = read(spark, tmp_path / "v.csv", [CSV_HEADER, csv_buffer.getvalue()])
    assert collect_sorted_rows(records.accepted()) == concepts


def test_quotes_in_unquoted_field_are_literal(spark, tmp_path):
    names = ['a"b', 'a""b', 'a"', ' "a"', ' ""', 'a\\"']
    lines = [f"{id},{name},,,,,,,,{name}" for id, name in enumerate(names)]
    accepted_df = read(spark, tmp_path / "v.csv", [CSV_HEADER, *lines]).accepted()
    assert collect_sorted_rows(
        accepted_df, "concept_id", "concept_name", "invalid_reason"
    ) == [(id, name, name) for id, name in enumerate(names)]


def test_new_release_overwrites_previous_release(spark, warehouse, tmp_path):
    seed(warehouse, read(spark, tmp_path / "1.csv", [CSV_HEADER, "1,old,,,,,,,,"]))
    tsv_lines = [CSV_HEADER.upper().replace(",", "\t"), "2\tnew, too" + "\t" * 8]
    seed(warehouse, read(spark, tmp_path / "2.csv", tsv_lines, "\t"))
    assert collect_sorted_rows(
        warehouse.read("concept"), "concept_id", "concept_name"
    ) == [(2, "new, too")]


def test_unexpected_header_raises_error(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the header"):
        read(spark, tmp_path / "v.csv", ["id,name", "1,a"])


def test_repeated_header_row_is_rejected(spark, warehouse, tmp_path):
    records = read(
        spark, tmp_path / "twice.csv", [CSV_HEADER, "1,,,,,,,,,", CSV_HEADER]
    )
    assert seed(warehouse, records) == SeedReport(accepted=1, rejected=1)
