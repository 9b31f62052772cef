"""Generate item pairs from sorted baskets for co-occurrence counting, tiled to bound the work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

from chartloom.session import get_shuffle_partitions

_TILE_SIZE = 64


def generate_item_pairs(
    baskets_df: DataFrame, in_range: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Pair each `item` of the sorted array `items` with every later item in range, as `follower`.

    Aggregate the result immediately so that only partial aggregates are shuffled. Large baskets
    are split into tiles, each holding a few items and their followers, and the tiles are
    repartitioned across tasks. Other columns are preserved.

    If `in_range(item, follower)` is true, it must also be true for any item between the two.
    """
    items = col("items")
    basket_size = size("items")

    def slice_in_range(position: Column, last_item: Column) -> Column:
        suffix = F.slice(items, position, basket_size)
        return (
            F.filter(suffix, lambda follower: in_range(last_item, follower))
            if in_range
            else suffix
        )

    start = col("start")
    last_tile_item = element_at(items, least(start + _TILE_SIZE - 1, basket_size))
    tiles_df = (
        baskets_df.filter(basket_size > _TILE_SIZE)
        .withColumn("start", explode(sequence(lit(1), basket_size, lit(_TILE_SIZE))))
        .withColumn("items", slice_in_range(start, last_tile_item))
        .drop("start")
        .repartition(get_shuffle_partitions(baskets_df.sparkSession))
    )
    all_tiles_df = baskets_df.filter(basket_size.between(2, _TILE_SIZE)).union(tiles_df)
    exploded_df = all_tiles_df.select(
        "*", posexplode(F.slice(items, 1, _TILE_SIZE)).alias("place", "item")
    )
    followers = slice_in_range(col("place") + 2, col("item"))
    return exploded_df.withColumn("follower", explode(followers)).drop("items", "place")
