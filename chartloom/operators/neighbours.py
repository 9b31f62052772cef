"""Approximate nearest neighbour search over sets, with cost linear in the number of sets.

Sets are sorted by their MinHash signatures, as in an LSH forest (Bawa, Condie and Ganesan,
WWW 2005): the more two sets overlap, the more likely they are to be adjacent. Each block of sorted
sets is compared with a single matrix product. Range partitioning evenly distributes even a large
group of identical sets, which hash partitioning would send to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from chartloom.operators.blocks import map_blocks
from chartloom.operators.kernels import closest_sets
from chartloom.operators.keyed import last_per_key
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import materialize

_SIGNATURE_LENGTH = 6


def find_nearest_neighbours(
    sets_df: DataFrame,
    min_jaccard: float,
    num_permutations: int = 24,
    block_size: int = 384,
) -> DataFrame:
    """Find the approximate nearest neighbour for each row of `id` and distinct `members`.

    Returns `other_id`, the `shared` member count and the `jaccard` similarity. These metrics are
    exact for the returned pair; only the search is approximate. Increasing `num_permutations`
    improves recall, but each permutation shuffles the sets once.
    """
    hashed_df = materialize(
        sets_df.selectExpr("id", "transform(members, m -> xxhash64(m)) AS members")
    )
    sorted_hashes = expr("sort_array(transform(members, m -> xxhash64(order_no, m)))")
    signatures_df = (
        hashed_df.withColumn(
            "order_no", explode(sequence(lit(1), lit(num_permutations)))
        )
        .withColumn("signature", F.slice(sorted_hashes, 1, _SIGNATURE_LENGTH))
        .selectExpr("signature[0] AS least_hash", "signature", "id", "members")
    )
    sort_columns = ["least_hash", "signature", "id"]
    partitioned_df = signatures_df.repartitionByRange(
        get_shuffle_partitions(sets_df.sparkSession), *sort_columns
    )
    candidates_df = map_blocks(
        partitioned_df.sortWithinPartitions(*sort_columns).select("id", "members"),
        closest_sets,
        block_size,
        "id STRING, other_id STRING, shared INT, jaccard DOUBLE",
    )
    matches_df = candidates_df.filter(col("jaccard") >= min_jaccard)
    return last_per_key(matches_df, ["id"], ["jaccard", "other_id"])
