"""Test the skew-safe operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from chartloom.operators.baskets import generate_item_pairs
from chartloom.operators.edit_distance import find_similar_record_pairs
from chartloom.operators.graphs import chain_ends, connected_components, shortest_paths
from chartloom.operators.keyed import top_per_key, filter_new_keys
from chartloom.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from chartloom.session import settings_applied
from chartloom.sources.scratch import create_small_dataframe
from tests.builders import collect_sorted_rows
from tests.metrics import collect_with_metric

EDGE_SCHEMA = "source BIGINT, target BIGINT"


def compute_hop_distances(start, edges):
    distances, frontier = {start: 0}, {start}
    for hops in itertools.count(1):
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)


def compute_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_matches_plain_join(spark, how):
    df = spark.range(9_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "string(id) AS name")
    assert collect_sorted_rows(
        Lookup(lookup_df, "key").join(df, how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_key_stays_distributed_across_partitions(spark):
    df = spark.range(0, 9_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = Lookup(spark.range(9_000).toDF("key"), "key").join(df)
    partition_counts_df = joined_df.groupBy(spark_partition_id(), "key").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] == 375


@pytest.mark.parametrize("count", [2, 1_200])
def test_top_per_key(spark, count):
    df = spark.range(5_000).selectExpr("id % 2 AS key", "id")
    top_df = top_per_key(df, ["key"], ["id"], count, "place")
    assert collect_sorted_rows(top_df, "id", "place") == [
        (id, id // 2 + 1) for id in range(2 * count)
    ]


def test_shortest_paths_handles_chains_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(20)] + [
        (2, 5),
        (2, 5),
        (20, 15),
        (7, 7),
        (30, 30),
    ]
    nodes = {node for edge in edges for node in edge}
    expected = [
        (a, b, hops)
        for a in nodes
        for b, hops in compute_hop_distances(a, edges).items()
    ]
    assert collect_sorted_rows(
        shortest_paths(create_small_dataframe(spark, edges, EDGE_SCHEMA))
    ) == sorted(expected)


def test_chain_ends_returns_terminal_node_or_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(37)]
    cycles = [(50, 50), (60, 61), (61, 62), (62, 60), (59, 60)]
    expected = [(n, 37, 37 - n) for n in range(37)] + sorted(
        (a, None, None) for a, _ in cycles
    )
    assert (
        collect_sorted_rows(
            chain_ends(create_small_dataframe(spark, chain + cycles, EDGE_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize("block_edges", [10, 10_000])
def test_connected_components(spark, block_edges):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(90)] + [(100, n) for n in range(101, 160)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    nodes_by_label = defaultdict(set)
    components_df = connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA), block_edges
    )
    for node, label in components_df.collect():
        nodes_by_label[label].add(node)
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {frozenset(compute_hop_distances(a, undirected_edges)) for a, _ in edges}
    assert set(map(frozenset, nodes_by_label.values())) == expected


@pytest.mark.parametrize("walk", [shortest_paths, chain_ends, connected_components])
def test_empty_graph_returns_no_rows(spark, walk):
    assert walk(create_small_dataframe(spark, [], EDGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize("reach", [None, 70])
def test_generates_item_pairs_for_small_and_large_baskets(spark, reach):
    baskets = [list(range(0, 3 * size, 3)) for size in (0, 1, 2, 64, 65, 128, 200)]
    is_in_range = reach and (lambda item, later_item: later_item - item <= reach)
    result_df = generate_item_pairs(
        create_small_dataframe(spark, zip(baskets), "items ARRAY<INT>"), is_in_range
    )
    pairs = [pair for basket in baskets for pair in itertools.combinations(basket, 2)]
    expected = [(a, b) for a, b in pairs if not reach or b - a <= reach]
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


@pytest.mark.parametrize(("max_edits", "crowded"), [(2, 1_000), (2, 3), (1, 3), (3, 5)])
def test_finds_all_pairs_within_edit_distance(spark, max_edits, crowded):
    rng = random.Random(max_edits)
    records = [
        (id, rng.choice("xy"), "".join(rng.choices("ab é😀", k=rng.randrange(10))))
        for id in range(220)
    ]
    records_with_nulls = [(900, None, "a"), (901, "x", None)]
    df = create_small_dataframe(
        spark, records + records_with_nulls, "id INT, block STRING, text STRING"
    )
    expected = [
        (a, b, edits)
        for (a, block_a, text_a), (b, block_b, text_b) in itertools.combinations(
            records, 2
        )
        if block_a == block_b
        and (edits := compute_edit_distance(text_a, text_b)) <= max_edits
    ]
    assert (
        collect_sorted_rows(
            find_similar_record_pairs(df, max_edits, crowded), "a.id", "b.id", "edits"
        )
        == expected
    )


def test_filter_new_keys_avoids_shuffle_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(20_000).selectExpr(
        "string(id) AS key", "sha2(string(id), 256) AS text"
    )
    with settings_applied(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        new_rows_df = filter_new_keys(
            df, "key", spark.range(0, 20_000, 2).selectExpr("string(id)")
        )
    rows, shuffle_record_counts = collect_with_metric(
        new_rows_df, "shuffleRecordsWritten"
    )
    assert sorted(int(row.key) for row in rows) == list(range(1, 20_000, 2))
    assert sum(shuffle_record_counts) == 0


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("stored_below", [0, 30_000])
def test_filter_new_keys_preserves_duplicates_and_treats_null_as_new(
    spark, stored_below
):
    df = spark.range(40_000).selectExpr("int(nullif(id % 35000, 4)) AS key", "id")
    existing_df = spark.range(0, stored_below, 2).selectExpr(
        "nullif(id, 4) AS wider_key"
    )
    result_df = filter_new_keys(df, "key", existing_df.union(existing_df))
    existing_keys = set(range(0, stored_below, 2)) - {4}
    assert result_df.columns == df.columns
    assert collect_sorted_rows(result_df, "id") == [
        (n,) for n in range(40_000) if n % 35_000 not in existing_keys
    ]
