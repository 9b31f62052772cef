"""Probabilistic record linkage trained on explicitly linked patient records.

Uses the Fellegi-Sunter model (JASA, 1969) with three classes of pair: matches, unrelated patients
and siblings (including twins). Linked records provide the m-probabilities and random pairs the
u-probabilities. Siblings agree on given name and gender only by chance, and their agreement on other
fields is estimated from the unlinked candidates, so a shared address, phone and surname are not
enough for a match. Exact address and phone matches get a term frequency adjustment, so common values
such as a clinic's details or a placeholder carry little weight.

Spark generates and compares the pairs. The model is fitted to counts per agreement pattern, and the
number of patterns does not depend on the number of patients.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lag,
    levenshtein,
    lit,
    log2,
    nullifzero,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from chartloom.functions.documents import JsonPath
from chartloom.identity.linkage import (
    find_linked_groups,
    extract_name_parts,
    normalize_text,
)
from chartloom.operators.edit_distance import find_similar_record_pairs
from chartloom.operators.keyed import top_per_key
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import latest_patients
from chartloom.sources.scratch import (
    materialize,
    materialize_with_count,
    create_small_dataframe,
)

# Two records are a candidate pair if, for any rule, they match exactly on the blocking keys and are
# at most two edits apart on the fuzzy field. All candidates are compared, so n distinct records that
# match under a rule yield n(n - 1) / 2 pairs. Only exact duplicates are reduced to representatives.
BLOCKING_RULES = (
    (("birth_date",), "full_name"),
    (("phone",), "given"),
    (("address",), "given"),
    (("birth_date", "phone"), "family"),
    (("birth_date", "address"), "family"),
)
_MAX_EDIT_DISTANCE = 2
_MAX_REPRESENTATIVES = 4

_FUZZY_MATCH_FIELDS = ("given", "family", "birth_date")
_COMPARISON_FIELDS = (*_FUZZY_MATCH_FIELDS, "gender", "address", "phone", "birth_order")
_CHANCE_AGREEMENT_FIELDS = ("given", "gender")
_FREQUENCY_WEIGHTED_FIELDS = ("address", "phone")
_AGREEMENT_COLUMNS = [f"{field}_agreement" for field in _COMPARISON_FIELDS]
_AGREEMENT_LEVELS = ("same", "close", "different")
_EM_ITERATIONS = 50


def score_candidate_pairs(raw_patients: DataFrame) -> DataFrame:
    """Return unlinked candidates (`id_a`, `id_b`) with field agreement and a `match_probability`.

    The probability is null if no candidates are linked, since there is then no training data.
    """
    profiles, patient_count = materialize_with_count(_build_profiles(raw_patients))
    profiles = materialize(_with_rarity_weights(profiles, patient_count))
    candidates = materialize(
        _compare_pairs(_generate_candidate_pairs(profiles)).distinct()
    )
    patterns = (
        candidates.withColumn("is_random", lit(False))
        .union(
            _compare_pairs(_sample_random_pairs(profiles, patient_count)).withColumn(
                "is_random", lit(True)
            )
        )
        .groupBy(array(*_AGREEMENT_COLUMNS).alias("levels"), "rarity")
        .agg(
            expr("sum(if(is_random, 0, link_weight)) AS linked"),
            expr("count_if(link_weight = 0 AND NOT is_random) AS unlinked"),
            expr("count_if(link_weight = 0 AND is_random) AS random"),
        )
        .collect()
    )
    scores = []
    if any(pattern.linked for pattern in patterns):
        levels, rarity, *counts = map(np.array, zip(*patterns, strict=True))
        probabilities = _fit_match_probabilities(levels, rarity, *counts, patient_count)
        scores = zip(
            levels.tolist(), rarity.tolist(), probabilities.tolist(), strict=True
        )
    schema = "levels ARRAY<STRING>, rarity INT, probability DOUBLE"
    model = create_small_dataframe(profiles.sparkSession, scores, schema)
    return (
        candidates.filter("link_weight = 0")
        .withColumn("levels", array(*_AGREEMENT_COLUMNS))
        .join(broadcast(model), ["levels", "rarity"], "left")
        .select(
            "id_a",
            "id_b",
            *_AGREEMENT_COLUMNS,
            col("probability").alias("match_probability"),
        )
    )


def _fit_match_probabilities(
    levels: np.ndarray,
    rarity: np.ndarray,
    linked_counts: np.ndarray,
    unlinked_counts: np.ndarray,
    random_counts: np.ndarray,
    patient_count: int,
) -> np.ndarray:
    """Estimate an unlinked pair's match probability per pattern by expectation-maximization."""
    one_hot_levels = levels[:, :, None] == np.array(_AGREEMENT_LEVELS)

    def estimate_level_probs(pair_counts: np.ndarray) -> np.ndarray:
        counts = np.einsum("p,pfl->fl", pair_counts, one_hot_levels) + 0.5
        return counts / counts.sum(axis=1, keepdims=True)

    def likelihood(level_probs: np.ndarray) -> np.ndarray:
        return np.where(one_hot_levels, level_probs, 1).prod(axis=(1, 2))

    m_probs = estimate_level_probs(linked_counts)
    u_probs = estimate_level_probs(random_counts)
    chance_mask = np.isin(_COMPARISON_FIELDS, _CHANCE_AGREEMENT_FIELDS)[:, None]
    frequency_mask = np.isin(_COMPARISON_FIELDS, _FREQUENCY_WEIGHTED_FIELDS)[
        :, None
    ] & (np.array(_AGREEMENT_LEVELS) == "same")
    unrelated_likelihood = (
        likelihood(np.where(frequency_mask, 1, u_probs)) * 0.5**rarity
    )
    unrelated_weights = patient_count * (patient_count - 1) / 2 * unrelated_likelihood
    match_weights = sibling_weights = np.full(len(levels), 0.5)
    for _ in range(_EM_ITERATIONS):
        sibling_level_probs = np.where(
            chance_mask,
            u_probs,
            estimate_level_probs(unlinked_counts * sibling_weights),
        )
        match_weights = (unlinked_counts @ match_weights + 1) * likelihood(m_probs)
        sibling_weights = (unlinked_counts @ sibling_weights + 1) * likelihood(
            sibling_level_probs
        )
        total = match_weights + sibling_weights + unrelated_weights
        match_weights = match_weights / total
        sibling_weights = sibling_weights / total
    return match_weights.round(6)


def _build_profiles(raw_patients: DataFrame) -> DataFrame:
    contacts = JsonPath.parse("telecom").cast(
        "array<struct<system:string,value:string>>"
    )
    fields = (
        "main_name",
        "birth_date",
        "gender_concept_id",
        "home",
        "multiplebirthinteger",
    )
    patients = latest_patients(raw_patients, *fields, contacts=contacts)
    phone = expr(
        "get(contacts.value, int(array_position(contacts.system, 'phone')) - 1)"
    )
    phone_digits = normalize_text(regexp_replace(phone, r"\D", ""))
    address = concat(
        normalize_text(get("home.line", 0)),
        expr("' ' || coalesce(home.postalCode, '')"),
    )
    return patients.join(find_linked_groups(raw_patients), "person_id", "left").select(
        col("person_id").alias("id"),
        "master_id",
        "group_size",
        *[part.alias(name) for name, part in extract_name_parts().items()],
        col("birth_date").cast("string"),
        nullifzero("gender_concept_id").alias("gender"),
        address.alias("address"),
        phone_digits.alias("phone"),
        col("multiplebirthinteger").alias("birth_order"),
    )


def _with_rarity_weights(profiles: DataFrame, patient_count: int) -> DataFrame:
    """Add inverse frequency weights, in bits, for addresses and phones shared between patients."""
    for field in _FREQUENCY_WEIGHTED_FIELDS:
        shared_values = (
            profiles.dropna(subset=field).groupBy(field).count().filter("count > 1")
        )
        rarity_bits = log2((patient_count - 1) / (col("count") - 1)).alias(
            f"{field}_rarity"
        )
        profiles = Lookup(shared_values.select(field, rarity_bits), field).join(
            profiles
        )
    return profiles


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate pairs (`a`, `b`). Non-representative duplicates pair only with their first copy."""
    # Put the id first so that the structs are ordered by it.
    record = struct("id", *profiles.drop("id").columns).alias("record")
    records = profiles.select(record, struct(*_COMPARISON_FIELDS).alias("fields"))
    representatives = materialize(
        top_per_key(records, ["fields"], ["record.id"], _MAX_REPRESENTATIVES, "place")
    )
    first_records = Lookup(
        representatives.filter("place = 1").selectExpr("fields", "record AS other"),
        "fields",
    )
    exact_matches = first_records.join(
        records.filter(coalesce("record.given", "record.family").isNotNull())
    )
    return (
        _apply_blocking_rules(representatives.select("record.*"))
        .union(exact_matches.select("record", "other"))
        .filter("record.id != other.id")
        .selectExpr("least(record, other) AS a", "greatest(record, other) AS b")
    )


def _apply_blocking_rules(profiles: DataFrame) -> DataFrame:
    """Return candidate pairs (`record`, `other`), once per matching blocking rule."""
    rules = [
        struct(
            concat(lit(f"{rule_index}:"), *blocking_keys).alias("block"),
            col(fuzzy_field).alias("text"),
        )
        for rule_index, (blocking_keys, fuzzy_field) in enumerate(BLOCKING_RULES)
    ]
    block_members = profiles.select("*", inline(array(*rules))).dropna(
        subset=["block", "text"]
    )
    # Most phones and addresses are unique, so skip the search for single-record blocks.
    multi_record_blocks = Lookup(
        block_members.groupBy("block").count().filter("count > 1"), "block"
    )
    pairs = find_similar_record_pairs(
        multi_record_blocks.join(block_members, "left_semi"), _MAX_EDIT_DISTANCE
    )
    return pairs.selectExpr("a AS record", "b AS other")


def _sample_random_pairs(profiles: DataFrame, patient_count: int) -> DataFrame:
    """Sample pseudorandom pairs by pairing adjacent patients within small hash buckets."""
    id_hash = xxhash64("b.id")
    bucket_window = Window.partitionBy(
        pmod(id_hash, lit(patient_count // 16 + 1))
    ).orderBy(id_hash)
    records = profiles.select(struct("*").alias("b"))
    return records.withColumn("a", lag("b").over(bucket_window)).filter("a IS NOT NULL")


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute field agreement per pair. Link weights sum to n - 1 over a linked group of size n."""
    rarities = [
        expr(f"if(a.{f} = b.{f}, a.{f}_rarity, 0)") for f in _FREQUENCY_WEIGHTED_FIELDS
    ]
    return pairs.select(
        expr("a.id AS id_a"),
        expr("b.id AS id_b"),
        *map(_agreement, _COMPARISON_FIELDS),
        F.round(sum(rarities)).cast("int").alias("rarity"),
        expr("if(a.master_id = b.master_id, 2 / a.group_size, 0) AS link_weight"),
    )


def _agreement(field: str) -> Column:
    left = col(f"a.{field}")
    right = col(f"b.{field}")
    level = when(left == right, "same")
    if field in _FUZZY_MATCH_FIELDS:
        level = level.when(levenshtein(left, right, _MAX_EDIT_DISTANCE) > 0, "close")
    return (
        level.when(left != right, "different")
        .otherwise("missing")
        .alias(f"{field}_agreement")
    )
