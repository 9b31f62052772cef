from collections import Counter

import pytest

from chartloom.operators.bloom import PAGE_BYTES, BloomFilter
from chartloom.operators.lookup import Lookup


@pytest.mark.parametrize(
    ("max_bytes", "false_share"), [(1 << 20, 0.01), (PAGE_BYTES, 0.5)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_bytes, false_share
):
    bloom = BloomFilter(spark.range(20_000), "id", 20_000, max_bytes)
    candidates_df, excluded_df = bloom.split(spark.range(120_000))
    assert excluded_df.filter("id < 20000").count() == 0
    assert (
        candidates_df.count()
        == 120_000 - excluded_df.count()
        < 20_000 + false_share * 100_000
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    lookup_df = spark.range(0, 300, 7).selectExpr(
        "nullif(string(id), '14') AS key", "id AS value"
    )
    df = spark.range(900).selectExpr(
        "id", "nullif(string(if(id % 3 = 0, 7, id)), '1') AS key"
    )
    actual = Lookup(lookup_df, "key").join_sparse(df, how)
    expected = df.join(lookup_df, "key", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())
