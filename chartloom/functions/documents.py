"""Parse semi-structured JSON using Spark's VARIANT type.

Providers may send the same field as an object or a scalar, so no fixed schema fits. Every accessor
returns null for a missing field, a JSON null or a type mismatch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Spark stops parsing after the first complete value and ignores the rest. Wrapping the input in a
# frame that ends with a sentinel makes trailing content detectable.
_END_SENTINEL = "<end of text>"
_FRAME_START = '{"v":['
_FRAME_END = f',"{_END_SENTINEL}"]}}'
_SIMPLE_KEY_PATTERN = re.compile(r"\w+", re.ASCII)

# The VARIANT parser rejects strings with more characters than this. `from_json` can lift the limit.
_MAX_VARIANT_STRING_LENGTH = 20_000_000
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRING_TRUNCATION_PATTERN = (
    r"""("(?:[^"\\]|\\u....|\\.){0,1000000}+)(?:[^"\\]++|\\.)*+("?)"""
)


def is_oversized(text: Column | str) -> Column:
    """Check whether the input may contain a string too long for a VARIANT, such as an attachment."""
    return octet_length(text) > _MAX_VARIANT_STRING_LENGTH


def parse_framed(text: Column | str) -> Column:
    """Parse JSON for `JsonPath.framed` and `is_single_json_object`, returning null if malformed.

    Oversized input keeps its structure, but each string is truncated to its first million
    characters. Use `extract_full_value` to read such a string in full.
    """
    truncated = when(
        is_oversized(text), regexp_replace(text, _STRING_TRUNCATION_PATTERN, "$1$2")
    )
    framed = concat(lit(_FRAME_START), coalesce(truncated, text), lit(_FRAME_END))
    return try_parse_json(framed)


def extract_full_value(text: Column | str, keys: Sequence[str]) -> Column:
    """Extract the value at a path of object keys as a string, without truncation."""
    for key in keys:
        schema = StructType([StructField(key, StringType())])
        text = from_json(text, schema, UNLIMITED_STRING_OPTIONS)[key]
    return text


def is_single_json_object(framed: Column | str) -> Column:
    """Check whether the parsed input was exactly one complete JSON object. Never returns null."""
    has_no_trailing_content = (
        JsonPath(framed, "$.v[1]").text().eqNullSafe(_END_SENTINEL)
    )
    return has_no_trailing_content & JsonPath.framed(framed).is_object()


@dataclass(frozen=True, eq=False)
class JsonPath:
    """A path into a parsed JSON document. Navigation extends the path without copying data."""

    variant: Column | str
    path: str = "$"

    @classmethod
    def framed(cls, framed: Column | str) -> JsonPath:
        """Return the root of a document produced by `parse_framed`."""
        return cls(framed, "$.v[0]")

    @classmethod
    def parse(cls, text: Column | str) -> JsonPath:
        """Return the root of a JSON string. Each accessor reparses it, so extract only one value."""
        # Trailing content either invalidates the array or object wrapper, or adds array elements.
        is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
        parsed = try_parse_json(concat(lit('{"v":'), text, lit("}")))
        return cls(when(is_single_value, parsed), "$.v")

    def at(self, *segments: str | int) -> JsonPath:
        """Navigate to a nested value by object keys and array indices."""
        node = self
        for segment in segments:
            if isinstance(segment, int):
                node = JsonPath(node.variant, f"{node.path}[{segment}]")
            elif _SIMPLE_KEY_PATTERN.fullmatch(segment):
                node = JsonPath(node.variant, f"{node.path}.{segment}")
            else:
                # Variant paths cannot escape keys that contain quotes, dots or brackets.
                node = JsonPath(try_element_at(node.members(), lit(segment)))
        return node

    def cast(self, sql_type: str) -> Column:
        """Cast the value to a SQL type. Parts that cannot be cast become null."""
        return try_variant_get(self.variant, self.path, sql_type)

    def text(self) -> Column:
        """Return any value as text: strings as is, numbers as digits, arrays and objects as JSON."""
        return self.cast("string")

    def json(self) -> Column:
        """Serialize the value as JSON."""
        value = self.cast("variant")
        return when(~is_variant_null(value), to_json(value))

    def string(self) -> Column:
        """Return the value if it is a JSON string."""
        return self._only("STRING", "string")

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean."""
        return self._only("BOOLEAN", "boolean")

    def integer(self, sql_type: str = "int") -> Column:
        """Return the value if it is a JSON integer that fits in `sql_type`."""
        return self._only("BIGINT", sql_type)

    def number(self) -> Column:
        """Return the value as a DOUBLE if it is a JSON number."""
        variant_type = schema_of_variant(self.cast("variant"))
        return when(
            variant_type.rlike("^(?:BIGINT|DECIMAL|DOUBLE)"), self.cast("double")
        )

    def elements(self) -> Column:
        """Return an array's elements as VARIANT values."""
        return self.cast("array<variant>")

    def members(self) -> Column:
        """Return an object's members as a map from key to VARIANT."""
        return self.cast("map<string,variant>")

    def is_object(self) -> Column:
        """Check whether the value is an object. Only objects can be cast to a struct."""
        return self.cast("struct<_:variant>").isNotNull()

    def length(self) -> Column:
        """Return an array's length without copying its elements."""
        return array_size(self.cast("array<struct<_:variant>>"))

    def _only(self, variant_type: str, sql_type: str) -> Column:
        return when(
            schema_of_variant(self.cast("variant")) == variant_type, self.cast(sql_type)
        )
