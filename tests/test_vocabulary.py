"""Tests for vocabulary queries against hand-computed expected rows."""

import json

from chartloom.vocabulary import queries
from tests.builders import raw_condition


def concept(concept_id, code, standard_concept=None, **overrides):
    defaults = {
        "concept_id": concept_id,
        "concept_code": code,
        "domain_id": "Condition",
    }
    return defaults | {"standard_concept": standard_concept} | overrides


def link(source_id, relationship_id, target_id, invalid_reason=None):
    concept_ids = {"concept_id_1": source_id, "concept_id_2": target_id}
    return concept_ids | {
        "relationship_id": relationship_id,
        "invalid_reason": invalid_reason,
    }


def test_code_maps_to_standard_concept_via_at_most_one_valid_relationship(answer):
    concepts = [concept(1, "A"), concept(2, "A", "S"), concept(3, "B"), concept(4, "C")]
    relationships = [
        link(3, "Maps to", 2, "D"),
        link(3, "Maps to", 5),
        link(4, "Maps to", 3),
    ]
    assert answer(
        queries.map_condition_concepts,
        raw_conditions=[
            raw_condition("c", "p", code) for code in ("A", "B", "C", "D", None)
        ],
        concept=[*concepts, concept(5, "E", "S")],
        concept_relationship=relationships,
    ) == [
        ("c", "A", 2, 2),
        ("c", "B", 3, 5),
        ("c", "C", 4, 0),
        ("c", "D", 0, 0),
        ("c", None, 0, 0),
    ]


def test_unmapped_codes_include_most_frequent_text_and_suggested_concept(answer):
    conditions = [
        raw_condition("1", "p", " a", code_text="b"),
        raw_condition("2", "p", " a", code_text="Z", batch_name="B"),
        raw_condition("3", None, " a"),
        raw_condition("4", "p", "A"),
        raw_condition("5", None, "x"),
    ]
    concepts = [concept(9, "A"), concept(8, "A ")]
    assert answer(
        queries.unmapped_codes, raw_conditions=conditions, concept=concepts
    ) == [
        (" a", 3, 1, 2, "Z", 8),
        ("x", 1, 0, 1, None, None),
    ]


def test_ambiguous_codes_report_extra_rows_from_join_fanout(answer):
    concepts = [
        concept(1, "A", vocabulary_id=name, concept_name="n")
        for name in ("b", "Z", None)
    ]
    assert answer(
        queries.ambiguous_codes,
        raw_conditions=[raw_condition("c", "p", code) for code in "AAB"],
        concept=[
            *concepts,
            concept(2, "B"),
            concept(3, "unused"),
            concept(4, "unused"),
        ],
    ) == [("A", 3, "Z,b", 1, 2, 4)]


def test_crosswalk_breaks_ties_by_lowest_code(answer):
    codings = [
        {"system": system, "code": code} for system, code in ("s1", "t3", "t2", "t2")
    ]
    conditions = [raw_condition("c", code_coding=json.dumps(codings))] * 2
    assert answer(queries.coding_crosswalk, raw_conditions=conditions) == [
        ("s", "1", "t", "2", 1, 0.5, True),
        ("s", "1", "t", "3", 1, 0.5, False),
        ("t", "2", "s", "1", 1, 1.0, True),
        ("t", "3", "s", "1", 1, 1.0, True),
    ]


def test_prevalence_counts_row_once_per_ancestor_with_multiple_paths_and_cycle(answer):
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 3)]
    assert answer(
        queries.prevalence_by_ancestor,
        raw_conditions=[
            raw_condition("c", *pair) for pair in ("pA", "pA", "pB", (None, "B"))
        ],
        concept=[
            concept(1, "A"),
            concept(2, "B"),
            concept(4, "top", concept_name="All"),
        ],
        concept_relationship=[
            link(child_id, "Is a", parent_id) for child_id, parent_id in edges
        ],
    ) == [(1, None, 2, 1), (2, None, 4, 1), (3, None, 4, 1), (4, "All", 4, 1)]
