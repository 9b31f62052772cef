"""Community detection on condition codes, using modularity-maximising label propagation.

Edges connect significantly associated codes. In each iteration, every code finds the neighbouring
community with the highest modularity gain (Barber and Clark, Physical Review E 80, 2009). Only a
fraction of the labels is updated at a time, to prevent two codes from oscillating. An iteration
that does not increase modularity is rolled back and retried with a smaller fraction. The algorithm
converges when no single label change can increase modularity.

Most codes are too rare to be significantly associated with any other code. Each of these isolated
codes is then assigned to the most common primary community among its patients.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    zeroifnull,
)

from chartloom.operators.lookup import Lookup
from chartloom.patterns.cooccurrence import find_associations
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import materialize, materialize_with_metric, release

logger = logging.getLogger(__name__)

_LABEL_UPDATE_PERCENT = 70

# An isolated code joins a community only if it is primary for at least this many of its patients.
_MIN_PATIENTS_TO_JOIN = 2


def detect_code_communities(code_sets: DataFrame, min_patients: int) -> DataFrame:
    """Assign a `community` to each `code` in the output of `collect_code_sets`.

    A community is named after its most common code. `community_size` is its number of codes,
    `patients` is the code's patient count, and `cohesion` is the fraction of the code's edge weight
    inside its community (null for isolated codes). An unassigned code forms a singleton community.
    `modularity` covers only the codes that have edges and is the same in every row.
    """
    code_sets = materialize(code_sets)
    # Integer weights make sums independent of order, which keeps the communities deterministic.
    edges = find_associations(code_sets, min_patients).selectExpr(
        "code", "other", "ceil(10 * z_score) weight"
    )
    edges = materialize(edges)
    labels, modularity = _propagate_labels(edges)
    connected_codes = (
        _sum_edge_weights_by_label(edges, labels)
        .join(labels, ["code", "label"], "right")
        .selectExpr("code", "label", "zeroifnull(pull) / degree AS cohesion")
    )
    members = materialize(
        _majority_patient_labels(code_sets, labels)
        .join(connected_codes, "code", "left")
        .selectExpr("code", "patients", "cohesion", "coalesce(label, choice) AS label")
    )
    communities = members.groupBy("label").agg(
        expr("min_by(code, (-patients, code)) AS community"), expr("count(*) AS size")
    )
    return members.join(communities, "label", "left").selectExpr(
        "code",
        "coalesce(community, code) AS community",
        "coalesce(size, 1) AS community_size",
        "patients",
        "cohesion",
        f"round({modularity}D, 9) AS modularity",
    )


class _PropagationState(NamedTuple):
    """The result of evaluating one label assignment.

    Attributes:
        wishes: Materialized labels, with each code's best candidate label in `wish`.
        modularity: Modularity of the current labels.
        keenest: The code with the largest gain from changing label; None once converged.
    """

    wishes: DataFrame
    modularity: float
    keenest: str | None


def _propagate_labels(edges: DataFrame) -> tuple[DataFrame, float]:
    """Run label propagation to convergence and return the labels and their modularity.

    Each connected `code` has its `degree`, its `label` and that label's `volume`.
    """
    degrees = edges.groupBy("code").agg(F.sum("weight").alias("degree"))
    initial_labels = degrees.selectExpr(
        "code", "degree", "code AS label", "degree AS volume"
    )
    labels, total_weight = materialize_with_metric(
        initial_labels, zeroifnull(F.sum("degree"))
    )
    if not total_weight:
        return labels, 0.0
    # Partition the edges once for all iterations. Zero-weight self-loops keep each code's current
    # label among its candidates.
    with_self_loops = edges.union(labels.selectExpr("code", "code", "0L"))
    edges = with_self_loops.repartition(
        get_shuffle_partitions(edges.sparkSession), "other"
    ).persist()
    try:
        best, percent, iterations = (
            _evaluate_labels(edges, labels, total_weight),
            _LABEL_UPDATE_PERCENT,
            0,
        )
        while best.keenest is not None:
            candidate, iterations = (
                _evaluate_labels(
                    edges, _update_labels(best, percent, iterations), total_weight
                ),
                iterations + 1,
            )
            if candidate.modularity > best.modularity or not percent:
                release(best.wishes)
                best, percent = candidate, _LABEL_UPDATE_PERCENT
            else:
                release(candidate.wishes)
                percent //= 3
    finally:
        edges.unpersist()
    logger.info(
        "modularity stopped rising at %.4f after %d sweeps", best.modularity, iterations
    )
    return best.wishes.select(*labels.columns), best.modularity


def _evaluate_labels(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> _PropagationState:
    # Scale gains by the total weight so that they stay integers and compare exactly.
    other_volume = "(volume - if(label = current, degree, 0))"
    gain = f"pull::DECIMAL(19) * {total_weight} - degree::DECIMAL(19) * {other_volume}"
    proposals = (
        _sum_edge_weights_by_label(edges, labels)
        .join(labels.selectExpr("code", "degree", "label AS current"), "code")
        .withColumn("gain", expr(gain))
        .groupBy("code", "degree", "current")
        .agg(
            expr("max((gain, label = current, label)) AS best"),
            expr("max((gain, pull, volume)) FILTER (WHERE label = current) AS own"),
        )
        .selectExpr(
            "*", "current AS label", "own.pull", "own.volume", "best.label AS wish"
        )
    )
    metrics = (
        f"(sum(pull::DECIMAL(19) * {total_weight} - degree::DECIMAL(19) * volume), "
        "max_by(if(wish = label, NULL, code), (best.gain - own.gain, code)))"
    )
    proposals, (scaled_modularity, max_gain_code) = materialize_with_metric(
        proposals, expr(metrics)
    )
    return _PropagationState(
        proposals, int(scaled_modularity) / total_weight**2, max_gain_code
    )


def _update_labels(state: _PropagationState, percent: int, iteration: int) -> DataFrame:
    """Move a `percent` sample of the codes, plus the highest-gain code, to their best labels."""
    is_sampled = pmod(F.hash("code", lit(iteration)), lit(100)) < percent
    new_label = when(is_sampled | (col("code") == state.keenest), col("wish"))
    updated = state.wishes.select(
        "code", "degree", coalesce(new_label, "label").alias("label")
    )
    # Each window partition has one row per code, regardless of the number of patients.
    return updated.withColumn(
        "volume", F.sum("degree").over(Window.partitionBy("label"))
    )


def _sum_edge_weights_by_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum each code's edge weights by neighbour label, as `pull`."""
    labelled_edges = edges.join(
        labels.selectExpr("code AS other", "label", "volume"), "other"
    )
    return labelled_edges.groupBy("code", "label", "volume").agg(
        F.sum("weight").alias("pull")
    )


def _majority_patient_labels(code_sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `code`, its `patients` count, and their most common primary label as `choice`."""
    person_codes = code_sets.select("person_id", explode("codes").alias("code"))
    primary_labels = (
        Lookup(labels.select("code", "label"), "code")
        .join(person_codes, "inner")
        .groupBy("person_id", "label")
        .count()
        .groupBy("person_id")
        .agg(expr("max_by(label, (count, hash(person_id, label))) AS label"))
    )
    votes = (
        code_sets.join(primary_labels, "person_id", "left")
        .select(explode("codes").alias("code"), "label")
        .groupBy("code", "label")
        .count()
    )
    is_eligible = f"label IS NOT NULL AND count >= {_MIN_PATIENTS_TO_JOIN}"
    return votes.groupBy("code").agg(
        expr("sum(count) AS patients"),
        expr(f"max_by(label, (count, label)) FILTER (WHERE {is_eligible}) AS choice"),
    )
