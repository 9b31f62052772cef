"""Range join between dates and the intervals that contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, floor, sequence, unix_date


def join_days_to_intervals(
    days_df: DataFrame, intervals_df: DataFrame, key: str, bin_size_days: int
) -> DataFrame:
    """Join rows to intervals on `key` where `day` is between `first_day` and `last_day`.

    Dates are binned by `bin_size_days`, which should be a typical interval length, and the bin is
    added to the join key. This spreads a skewed key across its bins and avoids comparing each of
    its days with all of its intervals.
    """

    def to_date_bin(date_column: str) -> Column:
        return floor(unix_date(date_column) / bin_size_days)

    overlapping_bins = explode(
        sequence(to_date_bin("first_day"), to_date_bin("last_day"))
    )
    return (
        days_df.withColumn("_stretch", to_date_bin("day"))
        .join(intervals_df.withColumn("_stretch", overlapping_bins), [key, "_stretch"])
        .filter("day BETWEEN first_day AND last_day")
        .drop("_stretch")
    )
