"""Parse dates and timestamps from provider data.

Timestamps are read as local wall-clock time, ignoring both the UTC offset and the session time
zone. Partial dates such as `2010-05` parse to null, because a plain cast would impute a day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    lit,
    month,
    regexp_replace,
    regexp_substr,
    rlike,
    substring,
    substring_index,
    unix_micros,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"


def parse_local_date(text: Column | str) -> Column:
    """Parse the date from a date or timestamp string, returning null if incomplete or invalid."""
    is_well_formed = rlike(
        text, lit(rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}{_UTC_OFFSET_PATTERN})?\z")
    )
    return when(is_well_formed, substring(text, 1, 10).try_cast("date"))


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse a string as TIMESTAMP_NTZ, or null if invalid. Date-only values parse as midnight."""
    without_offset = regexp_substr(
        text, lit(rf"^{_DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?={_UTC_OFFSET_PATTERN}\z))")
    )
    return without_offset.try_cast("timestamp_ntz")


def format_time_of_day(timestamp_col: str) -> Column:
    """Format a timestamp column as `HH:mm:ss`, plus fractional seconds without trailing zeros."""
    return substring_index(col(timestamp_col).cast("string"), " ", -1)


def parse_yyyymmdd(col_name: str) -> Column:
    """Parse a YYYYMMDD integer column, returning null unless it is a valid eight-digit date."""
    date_int = col(col_name)
    iso_date = regexp_replace(
        date_int.cast("string"), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    )
    return when(date_int.between(10_000_000, 99_999_999), iso_date.try_cast("date"))


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Compute the age on `as_of`. A 29 February birthday falls on 1 March in non-leap years."""

    def to_mmdd(date: Column | str) -> Column:
        return month(date) * 100 + dayofmonth(date)

    is_before_birthday = to_mmdd(as_of) < to_mmdd(birth_date)
    return year(as_of) - year(birth_date) - is_before_birthday.cast("int")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal without any time zone conversion."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_instant(timestamp_ntz_col: str) -> Column:
    """Interpret a wall-clock column as UTC. Watermarks require instants, and UTC has no DST."""
    return concat(col(timestamp_ntz_col).cast("string"), lit("Z")).cast("timestamp")


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC. This is the inverse of `to_instant`."""
    since_epoch = unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + since_epoch
