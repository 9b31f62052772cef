"""Record linkage of patient ids through explicit provider links and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    inline,
    lit,
    lower,
    nullif,
    trim,
)

from chartloom.functions.clinical import strip_uuid_prefix
from chartloom.functions.documents import JsonPath
from chartloom.operators.edit_distance import find_similar_record_pairs
from chartloom.operators.graphs import connected_components
from chartloom.operators.lookup import Lookup
from chartloom.operators.records import latest_patients


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def extract_name_parts() -> dict[str, Column]:
    """Extract the normalized first `given` name, `family` name and `full_name` from `main_name`."""
    given = normalize_text(get("main_name.given", 0))
    family = normalize_text("main_name.family")
    return {
        "given": given,
        "family": family,
        "full_name": concat(given, lit(" "), family),
    }


def find_linked_groups(raw_patients: DataFrame) -> DataFrame:
    """Return `master_id` and `group_size` for each `person_id` linked to another known patient.

    Links from all record versions are included and treated as undirected and transitive.
    """
    links = JsonPath.parse("link").cast("array<struct<other:struct<reference:string>>>")
    edges = (
        raw_patients.filter("link IS NOT NULL")
        .select(col("id").alias("source"), inline(links))
        .select("source", strip_uuid_prefix("other.reference").alias("target"))
    )
    patient_ids = raw_patients.selectExpr("id AS target").distinct()
    known_targets = Lookup(
        edges.select("target").distinct().join(patient_ids, "target", "semi"), "target"
    )
    members = connected_components(known_targets.join(edges, "left_semi"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("master_id"), count("*").alias("group_size")
    )
    members_with_master_id = Lookup(groups, "component").join(members)
    return members_with_master_id.selectExpr(
        "node AS person_id", "master_id", "group_size"
    )


def assign_master_ids(raw_patients: DataFrame) -> DataFrame:
    """Map each patient id to the minimum id in its linked group, or to itself if unlinked."""
    patient_ids = raw_patients.selectExpr("id AS person_id").distinct()
    return patient_ids.join(
        find_linked_groups(raw_patients), "person_id", "left"
    ).selectExpr(
        "person_id",
        "coalesce(master_id, person_id) AS master_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_fuzzy_matches(raw_patients: DataFrame, max_edits: int) -> DataFrame:
    """Find all patient pairs with the same birth date and full names at most `max_edits` apart."""
    patients = (
        latest_patients(raw_patients, "main_name", "birth_date", "multiplebirthinteger")
        .withColumns(extract_name_parts())
        .selectExpr(
            "person_id AS id",
            "birth_date AS block",
            "full_name AS text",
            "multiplebirthinteger AS birth_order",
        )
    )
    return find_similar_record_pairs(patients, max_edits).selectExpr(
        "a.id AS id_a",
        "b.id AS id_b",
        "block AS birth_date",
        "edits AS name_distance",
        "coalesce(a.birth_order != b.birth_order, false) AS possible_twins",
    )
