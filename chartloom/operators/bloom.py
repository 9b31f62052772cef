"""A bounded-size Bloom filter that identifies rows with no join match without shuffling them."""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from chartloom.sources.scratch import materialize

# The size of the bitmaps that Spark's `bitmap_construct_agg` builds.
PAGE_BYTES = 4096
_PAGE_BITS = 8 * PAGE_BYTES
_BITS_PER_KEY = 12
_MAX_PROBES = 4


class BloomFilter:
    """A paged Bloom filter over the `count` values of a table's `key`, using at most `max_bytes`.

    Each key sets a few bits in a single page. At 12 bits per key, the false positive rate is under
    1%. With fewer bits the rate increases, but there are never false negatives.
    """

    def __init__(self, table: DataFrame, key: str, count: int, max_bytes: int):
        target_pages = math.ceil(count * _BITS_PER_KEY / _PAGE_BITS)
        num_pages = max(1, min(target_pages, max_bytes // PAGE_BYTES))
        optimal_probes = round(math.log(2) * num_pages * _PAGE_BITS / max(count, 1))
        self._page = pmod(xxhash64(key), lit(num_pages))
        self._bits = [
            pmod(xxhash64(key, lit(probe)), lit(_PAGE_BITS)).cast("int")
            for probe in range(max(1, min(optimal_probes, _MAX_PROBES)))
        ]
        # Repartition the keys by page first so tasks do not each shuffle a copy of every page.
        paged_df = table.select(key, self._page.alias("_page")).repartition("_page")
        bits_df = paged_df.select("_page", explode(array(*self._bits)).alias("bit"))
        bitmaps_df = bits_df.groupBy("_page").agg(
            bitmap_construct_agg("bit").alias("_bitmap")
        )
        self._bitmaps = materialize(bitmaps_df)

    def marked(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, true if the row's key may be in the table. Requires no shuffle."""
        paged_df = df.withColumn("_page", self._page)
        joined_df = paged_df.join(broadcast(self._bitmaps), "_page", "left")
        might_contain = functools.reduce(operator.and_, map(_is_bit_set, self._bits))
        return joined_df.withColumn(flag_column, might_contain).drop("_page", "_bitmap")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        flagged_df = self.marked(df, "_passes")
        return flagged_df.filter("_passes").drop("_passes"), flagged_df.filter(
            "NOT _passes"
        ).drop("_passes")


def _is_bit_set(bit: Column) -> Column:
    byte = conv(F.hex(substring("_bitmap", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return getbit(byte, bit % 8).eqNullSafe(1)
