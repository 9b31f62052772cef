"""Parse the vocabulary CSV file: a header followed by one concept per line.

Each record's structure is validated before Spark's CSV parser reads it. On its own, the parser
treats an unclosed quote as a field that runs to the end of the line, accepting truncated records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    lit,
    replace,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from chartloom.operators.projection import select_once
from chartloom.sources.files import escape_glob
from chartloom.sources.schemas import SOURCE_SCHEMAS

# Patterns that non-empty values of each numeric column must match. Dates are YYYYMMDD.
_NUMBER_FORMATS = {
    "concept_id": r"\d+",
    "valid_start_date": r"\d{1,8}",
    "valid_end_date": r"\d{1,8}",
}
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def read_lines(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a file or a folder of part files into the `concept_csv` schema.

    `line_no` is 0 for headers and 1 for all other lines. The header must list the declared columns
    in order. Each file has one header; any duplicates within the file are treated as records.
    """
    header = separator.join(StructType.fromDDL(SOURCE_SCHEMAS["concept"]).names)
    df = spark.read.text(escape_glob(path)).selectExpr(
        "value line_text", "_metadata.file_path"
    )
    is_header = replace("line_text", lit('"')).rlike(rf"(?i)^\Q{header}\E\z")
    headers_df = df.filter(is_header)
    header_sample = headers_df.take(2)
    if not header_sample:
        raise ValueError(f"{path} lacks the header {header!r}")
    lines_df = df.select((~is_header).cast("bigint").alias("line_no"), "line_text")
    if len(header_sample) == 1:
        return lines_df
    is_duplicate = (
        row_number().over(Window.partitionBy("file_path").orderBy("line_text")) > 1
    )
    return lines_df.filter("line_no = 1").union(
        headers_df.select(is_duplicate.cast("bigint"), "line_text")
    )


class VocabularyRecords:
    """Records parsed from non-header lines in the `line_text` column. Empty lines are skipped."""

    def __init__(self, lines_df: DataFrame, separator: str = ","):
        self._schema = StructType.fromDDL(SOURCE_SCHEMAS["concept"])
        self._records = self._split(lines_df.filter("line_text != ''"), separator)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, separator: str = ","
    ) -> VocabularyRecords:
        """Read records from a file or a folder of part files."""
        return cls(read_lines(spark, path, separator).filter("line_no > 0"), separator)

    @classmethod
    def from_numbered_lines(cls, lines_df: DataFrame) -> VocabularyRecords:
        """Parse rows of `line_no` and `line_text`, treating the lowest `line_no` as the header."""
        header_line_no = lines_df.agg(F.min("line_no")).scalar()
        return cls(lines_df.filter(col("line_no") > header_line_no))

    def accepted(self) -> DataFrame:
        """Return valid records cast to the `concept` schema.

        Empty fields become null, codes remain strings and whitespace is not trimmed.
        """
        return self._records.filter("reason IS NULL").select(
            *[col(field.name).try_cast(field.dataType) for field in self._schema]
        )

    def rejected(self) -> DataFrame:
        """Return the `line_text` and rejection `reason` of each invalid record."""
        return self._records.filter("reason IS NOT NULL").select("line_text", "reason")

    def _split(self, lines_df: DataFrame, separator: str) -> DataFrame:
        sep = rf"\x{{{ord(separator):x}}}"
        field = rf'(?:{_QUOTED_FIELD}|(?!")[^{sep}]*+)'
        line = col("line_text")
        format_error = (
            when(
                line.rlike(rf"^{field}(?:{sep}{field}){{{len(self._schema) - 1}}}\z"),
                None,
            )
            .when(
                line.rlike(rf"^{field}(?:{sep}{field})*+\z"), "wrong number of fields"
            )
            .otherwise("unbalanced quotes")
        )
        string_schema = ", ".join(f"{name} STRING" for name in self._schema.names)
        record = from_csv(line, string_schema, {"sep": separator, "escape": '"'})
        parsed_df = select_once(
            lines_df, "line_text", record=record, misshapen=format_error
        )
        numeric_errors = [
            when(~_is_valid_number(col("record")[name], pattern), f"bad {name}")
            for name, pattern in _NUMBER_FORMATS.items()
        ]
        reason = coalesce("misshapen", *numeric_errors)
        return parsed_df.select("line_text", "record.*", reason.alias("reason"))


def _is_valid_number(value: Column, pattern: str) -> Column:
    return (
        value.isNull()
        | value.rlike(rf"^{pattern}\z") & value.try_cast("bigint").isNotNull()
    )
