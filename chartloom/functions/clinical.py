"""Column expressions for clinical codes, resource references and standard concept ids."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    when,
)

from chartloom.functions.documents import JsonPath

# Standard concept ids of the common clinical model.
NO_CONCEPT = 0
GENDER_CONCEPTS = {"male": 8507, "female": 8532}
STATUS_CONCEPTS = {"active": 9181, "resolved": 37109701}
PROBLEM_LIST_CONCEPT = 32840

# Verification statuses that mark a condition as ruled out or retracted by the provider.
REFUTED = "refuted"
RETRACTED = "entered-in-error"

# Prefix of references within a bundle, and the relative prefix some providers use for patients.
ID_PREFIX = "urn:uuid:"
RELATIVE_PREFIX = "Patient/"

# A character that JSON allows unescaped in a string. Java matches enumerated characters with one
# table lookup, which is several times faster than testing a range.
_UNESCAPED_CHAR_PATTERN = (
    r'[^"\\' + "".join(rf"\x{codepoint:02x}" for codepoint in range(32)) + "]"
)
_JSON_STRING_PATTERN = (
    rf'{_UNESCAPED_CHAR_PATTERN}*(?:\\["\\/]{_UNESCAPED_CHAR_PATTERN}*)*+'
)


def _build_coding_element_pattern(code_pattern: str) -> str:
    return rf'\{{"system": ?"{_JSON_STRING_PATTERN}", ?"code": ?"{code_pattern}"(?:, ?"display": ?"{_JSON_STRING_PATTERN}")?\}}'


# Fast path for the format of nearly every coding. Any match is valid JSON, and matching takes a
# fifth of the time of parsing. Other input falls back to the JSON parser.
_STANDARD_CODING_PATTERN = rf"^\[{_build_coding_element_pattern(f'({_UNESCAPED_CHAR_PATTERN}+)')}(?:, ?{_build_coding_element_pattern(_JSON_STRING_PATTERN)})*+\]\z"

_DECIMAL_CODE_PATTERN = r'("code"\s*:\s*)(-?(?:0|[1-9]\d*)\.\d+)(?=\s*[,}])'


def extract_first_code(coding: Column | str) -> Column:
    """Return the `code` of a coding array's first element as a string, or null if missing.

    Numeric codes keep their original digits, since 250.1 and 250.10 are different diagnoses.
    """
    fast_path_code = nullif(
        regexp_extract(coding, _STANDARD_CODING_PATTERN, 1), lit("")
    )
    quoted_decimals = regexp_replace(coding, _DECIMAL_CODE_PATTERN, '$1"$2"')
    return coalesce(
        fast_path_code, JsonPath.parse(quoted_decimals).at(0, "code").text()
    )


def strip_uuid_prefix(reference: Column | str) -> Column:
    """Remove every `urn:uuid:` from a resource reference, preserving other prefixes."""
    return replace(reference, lit(ID_PREFIX))


def gender_concept(gender: Column | str) -> Column:
    """Map a gender to its concept id, ignoring case. Padded, unknown and null values map to 0."""
    return _map_to_concept_id(
        lambda name: rlike(gender, lit(rf"(?i)^{name}\z")), GENDER_CONCEPTS
    )


def gender_label(concept_id_col: str) -> Column:
    """Map a column of gender concept ids to `male`, `female` or `unknown`."""
    labels = [
        when(col(concept_id_col) == concept_id, name)
        for name, concept_id in GENDER_CONCEPTS.items()
    ]
    return coalesce(*labels, lit("unknown"))


def status_concept(status_col: str) -> Column:
    """Map a status of exactly `active` or `resolved` to its concept id, and anything else to 0."""
    return _map_to_concept_id(lambda name: col(status_col) == name, STATUS_CONCEPTS)


def _map_to_concept_id(
    predicate: Callable[[str], Column], concepts: Mapping[str, int]
) -> Column:
    branches = [
        when(predicate(name), concept_id) for name, concept_id in concepts.items()
    ]
    return coalesce(*branches, lit(NO_CONCEPT))
