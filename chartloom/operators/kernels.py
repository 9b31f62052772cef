"""The NumPy steps that run on blocks in tasks. They import nothing else from this library."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def merge_nodes(edges: pa.Table, seed: int) -> pa.Table:
    """Point each node at the node with the least random draw that the block's edges join it to.

    Draws differ by seed but not by block, so a constant share of the nodes merges in every pass
    even if no block holds two adjacent edges.
    """
    ends = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    hashes = pd.util.hash_array(ends.dictionary.to_numpy(zero_copy_only=False))
    draws = pd.util.hash_array(hashes + np.uint64(seed)).view(np.int64)
    order = np.argsort(draws)
    left, right = np.argsort(order)[ends.indices.to_numpy()].reshape(2, -1)

    parent = np.arange(len(order))
    while (parent[left] != parent[right]).any():
        lower, higher = np.sort([parent[left], parent[right]], axis=0)
        np.minimum.at(parent, higher, lower)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    nodes = ends.dictionary.take(order)
    return pa.table(
        {"node": nodes, "parent": nodes.take(parent), "draw": draws[order][parent]}
    )


def closest_sets(sets: pa.Table) -> pa.Table:
    """For each `id` of a block, the other whose `members` have the greatest Jaccard similarity."""
    ids = sets["id"].combine_chunks()
    members = sets["members"].combine_chunks()
    rows = np.arange(len(ids))
    sizes = members.value_lengths().to_numpy()
    item = members.flatten().dictionary_encode().indices.to_numpy()
    # An item that only one set has adds to no intersection and needs no column.
    is_shared = np.bincount(item) > 1
    column = np.cumsum(is_shared) - 1
    kept = is_shared[item]
    holds = np.zeros((len(ids), is_shared.sum()), np.float32)
    holds[np.repeat(rows, sizes)[kept], column[item[kept]]] = 1

    shared = holds @ holds.T
    size = sizes.astype(np.float32)
    similarity = shared / (size[:, None] + size - shared)
    owner = ids.dictionary_encode().indices.to_numpy()
    similarity[owner[:, None] == owner] = -1
    best = similarity.argmax(axis=1)
    common = shared[rows, best].astype(np.int32)
    jaccard = common / (sizes + sizes[best] - common)
    found = pa.table(
        {"id": ids, "other_id": ids.take(best), "shared": common, "jaccard": jaccard}
    )
    return found.filter(owner != owner[best])


def select_top_candidates(
    persons: pa.Table, model: pa.Table, count: int, digits: int
) -> pa.Table:
    """For each `person_id`, the `count` candidates of highest `score` that their `codes` lack.

    The model has a row per `code`; those with a `slot` are the candidates. A score is a candidate's
    `share`, plus the person's `damping` times the `rises` that their codes give to its slot. Of
    scores that agree to `digits` decimals, that of the lower slot comes first.
    """
    candidates = model.select(["slot", "code", "share"]).drop_null().sort_by("slot")
    shares = candidates["share"].to_numpy()
    own_slot = model["slot"].fill_null(-1).to_numpy()
    slots, rises = (
        [
            row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)
            for row in model[name]
        ]
        for name in ("slots", "rises")
    )
    codes = persons["codes"].combine_chunks()
    model_rows = pc.index_in(codes.flatten(), model["code"].combine_chunks()).fill_null(
        -1
    )
    histories = np.split(
        model_rows.to_numpy(), np.cumsum(codes.value_lengths().to_numpy())
    )

    chosen = np.full((len(persons), max(0, min(count, len(shares)))), -1)
    chosen_scores = np.zeros(chosen.shape)
    count = chosen.shape[1]
    for person, damping in enumerate(persons["damping"].to_numpy() if count else ()):
        held = histories[person][histories[person] >= 0]
        scores = np.zeros(len(shares))
        for row in held.tolist():
            np.add.at(scores, slots[row], rises[row])
        scores = shares + scores * damping
        scores[own_slot[held][own_slot[held] >= 0]] = -1
        least = max(0, np.partition(scores, -count)[-count] - 2 * 10.0**-digits)
        close = np.flatnonzero(scores >= least)
        best = close[np.argsort(-scores[close].round(digits), kind="stable")[:count]]
        chosen[person, : len(best)], chosen_scores[person, : len(best)] = (
            best,
            scores[best],
        )

    found = np.nonzero(chosen >= 0)
    return pa.table(
        {
            "person_id": persons["person_id"].take(found[0]),
            "code": candidates["code"].take(chosen[found]),
            "score": chosen_scores[found],
        }
    )
