"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH banding.

Identical texts are first deduplicated into one node. Nodes are shuffled by band key, and those that
share a bucket are candidates. Candidate pairs are never materialized. Each node is assigned to a
cell of bounded size with the other nodes of its largest bucket, and is replicated for every other
cell in which it has a candidate. A tile holds the nodes of one cell, or the candidates between two
cells, and is compared on the full n-gram sets. A pair is therefore verified once however many bands
it shares, a small cluster of near-duplicates is a single tile, and a very large cluster is spread
over many tasks.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from chartloom.llm import corpus
from chartloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    rebatch_by_text_bytes,
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_doc_indices,
)
from chartloom.llm.corpus import BATCH_BYTES, map_texts
from chartloom.llm.minhash import LshBanding, hash_ngrams
from chartloom.operators.graphs import connected_components
from chartloom.operators.keyed import first_per_key
from chartloom.operators.lookup import Lookup
from chartloom.sources.scratch import materialize

# A node occupies one slot in its cell per this many n-grams, rounded up.
_NGRAMS_PER_SLOT = 512
_MATRIX_COLUMNS = 4096


class JaccardJoin:
    """Match all documents whose n-gram sets have a Jaccard similarity of at least `threshold`.

    N-grams are `width` consecutive words, ASCII-lowercased. There are no false positives. A pair
    exactly at the threshold is found with probability at least `recall`, and more similar pairs are
    almost always found.

    Null text is treated as empty. A text with fewer than `width` words only matches texts with the
    same words, so all empty texts match. Texts are never truncated. Duplicate rows are treated like
    any other exact duplicate, and null ids sort last. Other columns may have any names, and empty
    input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        recall: float = 0.99999,
        max_hashes: int = 384,
        cell_places: int = 512,
    ):
        self._docs, self._threshold = docs, threshold
        self.banding = LshBanding.for_recall(threshold, recall, max_hashes)
        texts_df = docs.select(corpus.doc_id(), _text_digest(), corpus.text())
        self._signed = materialize(
            map_texts(
                texts_df,
                functools.partial(
                    _compute_signatures, width=width, banding=self.banding
                ),
                "doc_id BIGINT, digest BINARY, grams BIGINT, buckets ARRAY<BIGINT>",
            )
        )
        self._nodes = materialize(_nodes(self._signed))
        member_lookup = Lookup(
            _with_partner_cells(_assign_cells(self._nodes, cell_places)), "digest"
        )
        self._tiles = _tiles(
            member_lookup.join_sparse(texts_df, "inner", self._signed), width
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts as `doc_id`, `other_id` and `jaccard`.

        A text is identified by its minimum document id, the `text_id` in `classes`.
        """
        return self._verified(
            _tile_to_edges, "doc_id BIGINT, other_id BIGINT, jaccard DOUBLE"
        )

    def classes(self) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links`, `class_size` and `text_id` for each input row.

        A class is a connected component of matching documents, identified by its minimum id.
        `n_links` counts the other documents that match directly, including exact duplicates.
        """
        return self._classes.join(self._signed.select("doc_id", "digest")).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
            coalesce("class_size", lit(1)).alias("class_size"),
            coalesce("text_id", "doc_id").alias("text_id"),
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input, keeping the full row with the minimum id in each class."""
        keyed_df = self._docs.select(
            corpus.row_struct(), corpus.doc_id(), _text_digest()
        )
        joined_df = self._classes.join_sparse(keyed_df, "left", self._signed)
        representatives_df = joined_df.filter(
            col("leads") & col("doc_id").eqNullSafe(col("class_id"))
        )
        singletons_df = joined_df.filter(isnull("leads"))
        return singletons_df.unionByName(
            first_per_key(representatives_df, ["digest"], ["doc_id"])
        ).select("row.*")

    def with_class_key(self, *columns: Column | str) -> DataFrame:
        """Return the given columns and a `class_key` for each input row.

        Unlike `class_id`, the key is unique per class even when ids are null or duplicated.
        """
        representative_lookup = Lookup(
            self._classed.selectExpr("digest", "leader.digest AS leader"), "digest"
        )
        keyed_df = self._docs.select(struct(*columns).alias("row"), _text_digest())
        class_key = F.hex(coalesce("leader", "digest")).alias("class_key")
        return representative_lookup.join(keyed_df, "left", self._signed).select(
            "row.*", class_key
        )

    @functools.cached_property
    def _classes(self) -> Lookup:
        """Lookup from text digest to class, excluding singleton classes."""
        class_exprs = [
            "leader.text_id AS class_id",
            "leader.digest = digest AS leads",
            "class_size",
        ]
        return Lookup(
            self._classed.selectExpr("digest", "text_id", "n_links", *class_exprs),
            "digest",
        )

    @functools.cached_property
    def _classed(self) -> DataFrame:
        """Each matched text, with its class representative (`leader`) and class size."""
        tile_components_df = materialize(
            self._verified(
                _tile_to_components, "node BIGINT, root BIGINT, links BIGINT"
            )
        )
        components_df = connected_components(
            tile_components_df.selectExpr("node AS source", "root AS target")
        )
        matched_nodes_df = (
            tile_components_df.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components_df, "node")
        )
        texts_df = materialize(
            self._nodes.join(matched_nodes_df, "node", "left")
            .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
            .withColumn("component", coalesce("component", "node"))
            .filter("n_links > 0")
            .select("digest", "text_id", "copies", "n_links", "component")
        )
        representatives_df = texts_df.groupBy("component").agg(
            F.min(struct(isnull("text_id"), "text_id", "digest")).alias("leader"),
            F.sum("copies").alias("class_size"),
        )
        return Lookup(representatives_df, "component").join(texts_df, "inner")

    def _verified(
        self, report: Callable[[_Tile], pa.RecordBatch], schema: str
    ) -> DataFrame:
        verify_fn = functools.partial(
            _verify_tiles, threshold=self._threshold, report=report
        )
        return map_texts(self._tiles, verify_fn, schema)


class _Tile(NamedTuple):
    """Nodes from one or two cells and their similarity matrix, with 0 for unmatched pairs."""

    members: pa.StructArray
    jaccard: np.ndarray


def _text_digest() -> Column:
    return unhex(sha2(corpus.text(), 256)).alias("digest")


def _nodes(signatures_df: DataFrame) -> DataFrame:
    deduplicated_df = signatures_df.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"),
        count("*").alias("copies"),
        any_value("grams").alias("grams"),
        any_value("buckets").alias("buckets"),
    )
    return deduplicated_df.withColumn("node", monotonically_increasing_id())


def _assign_cells(nodes_df: DataFrame, cell_places: int) -> DataFrame:
    """Return the nodes that share a bucket, with their shared `buckets` and assigned `cell`."""
    node_buckets_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    bucket_sizes_df = node_buckets_df.groupBy("bucket").agg(
        count("*").alias("size"), F.max("node").alias("last")
    )
    shared_buckets_df = Lookup(
        bucket_sizes_df.filter("size > 1"), "bucket"
    ).join_sparse(node_buckets_df, "inner")
    node_groups_df = shared_buckets_df.groupBy("node").agg(
        F.max(struct("size", "last"))["last"].alias("home"),
        collect_set("bucket").alias("buckets"),
    )
    members_df = materialize(nodes_df.drop("buckets").join(node_groups_df, "node"))
    cell_id = xxhash64("host", pmod(xxhash64("digest"), "cells")).alias("cell")
    assigned_df = Lookup(_assign_hosts(members_df, cell_places), "home").join(
        members_df, "inner"
    )
    return materialize(
        assigned_df.select("digest", "node", "text_id", "copies", "buckets", cell_id)
    )


def _assign_hosts(members_df: DataFrame, cell_places: int) -> DataFrame:
    """Map each node group (`home`) to a target group (`host`) and the target's number of `cells`.

    A group is identified by one node of its bucket. A group too small to fill a cell is merged into
    that node's group, so the outliers of a large cluster do not create small cells that all the
    other nodes would have to be replicated to.
    """
    total_slots = F.sum(ceil(col("grams") / _NGRAMS_PER_SLOT)).alias("places")
    parent_groups_df = members_df.selectExpr("node AS home", "home AS next_home")
    target_group = when(col("places") < cell_places, col("next_home")).otherwise(
        col("home")
    )
    groups_df = (
        members_df.groupBy("home")
        .agg(total_slots)
        .join(parent_groups_df, "home")
        .withColumn("host", target_group)
    )
    cell_counts_df = groups_df.groupBy("host").agg(
        ceil(F.sum("places") / cell_places).alias("cells")
    )
    return groups_df.join(cell_counts_df, "host").select("home", "host", "cells")


def _with_partner_cells(members_df: DataFrame) -> DataFrame:
    """Replace each member's `buckets` with `partners`: its own cell and its candidates' cells."""
    node_buckets_df = members_df.select(
        "node", "cell", explode("buckets").alias("bucket")
    )
    bucket_cells_df = node_buckets_df.groupBy("bucket").agg(
        collect_set("cell").alias("cells")
    )
    cross_cell_df = Lookup(
        bucket_cells_df.filter(size("cells") > 1), "bucket"
    ).join_sparse(node_buckets_df, "inner")
    partners_df = cross_cell_df.groupBy("node").agg(
        array_distinct(flatten(collect_list("cells"))).alias("partners")
    )
    joined_df = members_df.drop("buckets").join(partners_df, "node", "left")
    return joined_df.withColumn("partners", coalesce("partners", array("cell")))


def _tiles(member_texts_df: DataFrame, width: int) -> DataFrame:
    """Return one row of `members` per tile. This is the only step that shuffles n-gram sets."""
    member_cols = ["cell", "node", "text_id", "copies"]
    representatives_df = member_texts_df.filter(
        col("doc_id").eqNullSafe(col("text_id"))
    )
    ngram_sets_df = map_texts(
        representatives_df.select(*member_cols, "partners", "text"),
        functools.partial(_add_ngram_sets, width=width),
        f"{' BIGINT, '.join(member_cols)} BIGINT, partners ARRAY<BIGINT>, set BINARY",
    )
    return (
        ngram_sets_df.withColumn("partner", explode("partners"))
        .groupBy(least("cell", "partner"), greatest("cell", "partner"))
        .agg(collect_set(struct(*member_cols, "set")).alias("members"))
        .select("members")
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, banding: LshBanding
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        hashes, offsets = hash_ngrams(pc.ascii_lower(batch["text"]), width)
        band_keys = banding.keys(hashes, offsets).ravel()
        buckets = to_list_array(band_keys, banding.bands * np.arange(len(offsets)))
        with_counts = batch.drop_columns("text").append_column(
            "grams", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("buckets", buckets)


def _add_ngram_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        hashes, offsets = hash_ngrams(pc.ascii_lower(batch["text"]), width)
        ngram_sets = [
            np.unique(hashes[start:stop]) for start, stop in itertools.pairwise(offsets)
        ]
        packed = to_binary_array(
            np.concatenate(ngram_sets),
            sizes_to_offsets([len(ngrams) for ngrams in ngram_sets]),
        )
        yield batch.drop_columns("text").append_column("set", packed)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch],
    threshold: float,
    report: Callable[[_Tile], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if results := [
            report(_compare_tile_members(members.values, threshold))
            for members in batch["members"]
        ]:
            yield pa.concat_batches(results)


def _compare_tile_members(members: pa.StructArray, threshold: float) -> _Tile:
    """Verify a tile's pairs. In a two-cell tile, same-cell pairs are left to other tiles."""
    cell_ids = members.field("cell").to_numpy()
    join_side = cell_ids if (cell_ids != cell_ids[0]).any() else np.arange(len(members))
    is_candidate = join_side[:, None] != join_side

    ngram_sets = members.field("set")
    intersection_sizes = _compute_intersection_sizes(ngram_sets)
    set_sizes = pc.binary_length(ngram_sets).to_numpy() // 8
    jaccard = intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
    return _Tile(members, jaccard * (is_candidate & (jaccard >= threshold)))


def _compute_intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Return pairwise intersection sizes for sets of 64-bit items, valid only off the diagonal."""
    data, offsets = flatten_bytes(sets)
    _, codes, item_counts = np.unique(
        data.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = item_counts[codes] > 1
    num_shared = np.count_nonzero(item_counts > 1)
    rows = offsets_to_doc_indices(offsets // 8)[is_shared]
    columns = np.cumsum(item_counts > 1)[codes[is_shared]] - 1
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for chunk_start in range(0, num_shared, _MATRIX_COLUMNS):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(intersection_sizes), min(_MATRIX_COLUMNS, num_shared - chunk_start)),
            np.float32,
        )
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _tile_to_edges(tile: _Tile) -> pa.RecordBatch:
    edge_indices = np.nonzero(np.triu(tile.jaccard))
    ids = [tile.members.field("text_id").take(indices) for indices in edge_indices]
    min_ids = pc.min_element_wise(*ids)
    max_ids = pc.max_element_wise(*ids, skip_nulls=False)
    return pa.record_batch(
        {"doc_id": min_ids, "other_id": max_ids, "jaccard": tile.jaccard[edge_indices]}
    )


def _tile_to_components(tile: _Tile) -> pa.RecordBatch:
    """Return each matched node's component root and matching document count within the tile."""
    adjacency = tile.jaccard > 0
    nodes = tile.members.field("node")
    roots = np.arange(len(nodes))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        parents = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = parents[parents]
    match_counts = adjacency @ tile.members.field("copies").to_numpy()
    rows = pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "links": match_counts}
    )
    return rows.filter(match_counts > 0)
