"""Strict JSON parsing with Spark's built-in functions, at any size and nesting depth.

Spark's JSON readers accept truncated input, reformat numbers, and reject valid input that is very
large or deeply nested. This module validates the whole document first, then splits it level by
level *as text*. Values keep their original formatting and are only parsed on request.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.arrays import exclusive_scan, let

# Regexes can match nested brackets only to a fixed depth. Deeper brackets are masked with control
# characters, which cannot occur in valid JSON, until their value is read.
_PATTERN_DEPTH = 10
_BRACKETS = "[]{}"
_DEEP_BRACKETS = "\x01\x02\x03\x04"

_SPACE = r"[ \t\r\n]*+"
# Java matches a greedy class much faster than a possessive one. Backtracking fails immediately.
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_FILLER = r'[^"\[\]{}]*'

_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALID_SCALAR = (
    rf"{_VALID_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
)
_VALID_ELEMENT = rf"{_SPACE}(?:{_VALID_SCALAR}){_SPACE}"
_VALID_MEMBER = rf"{_SPACE}{_VALID_STRING}{_SPACE}:{_VALID_ELEMENT}"
_FRAGMENT_SCHEMA = "struct<depth int, place int, text string>"
_FLAT_CONTAINERS = (
    rf"\A 0 (?:\[(?:{_VALID_ELEMENT}(?:,{_VALID_ELEMENT})*+|{_SPACE})\]"
    rf"|\{{(?:{_VALID_MEMBER}(?:,{_VALID_MEMBER})*+|{_SPACE})\}})++\z"
)

# Fast path for the common case: a flat object without escapes, whose numbers round-trip unchanged.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]{0,9999}+"'
_PLAIN_NUMBER = r"-?(?:[1-9]\d{0,6}+\.|0\.(?!000))\d{0,5}[1-9]|-?[1-9]\d{0,17}+|0"
_PLAIN_MEMBER = (
    rf"{_SPACE}{_PLAIN_STRING}: ?+(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}|null|true|false)"
)
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+{_SPACE}\}}\z"


@cache
def checked_object(column: str) -> Column:
    """Prepare a string column for the functions below; null unless it is one valid JSON object."""
    text = F.col(column)
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    passes_fast_check = trimmed.rlike(
        rf"\A{_container_pattern(_PATTERN_DEPTH)}\z"
    ) & _parser_accepts(text)
    validated = F.when(passes_fast_check, trimmed).otherwise(
        _validate_by_depth(trimmed)
    )
    return F.when(trimmed.startswith("{") & trimmed.endswith("}"), validated)


def elements(value: Column, *path: str) -> Column:
    """Return the elements of the array at an optional member ``path``; null if not an array."""
    return let(
        _text_from_path(value, path),
        lambda suffix: F.when(suffix.startswith("["), _parts(suffix)),
    )


def members(value: Column, *path: str) -> Column:
    """Return each object member's ``name`` and ``value`` in order, like :func:`elements`."""

    def pair_members(parts: Column) -> Column:
        return F.transform(
            F.filter(parts, lambda _, i: i % 2 == 0),
            lambda name, i: F.struct(
                _decode_string(name).alias("name"), parts[2 * i + 1].alias("value")
            ),
        )

    def parse_object(suffix: Column) -> Column:
        return F.when(suffix.startswith("{"), let(_parts(suffix), pair_members))

    return let(_text_from_path(value, path), parse_object)


def member(value: Column, name: str) -> Column:
    """Return a member's value, or null if it is missing or ``value`` is not an object."""
    return F.get(
        F.regexp_extract_all(
            value, F.lit(rf"\A{_member_prefix_pattern(name)}({_value_pattern()})")
        ),
        0,
    )


def as_written(value: Column) -> Column:
    """Return the original JSON text of a value, restoring any masked brackets."""
    is_container = value.startswith("[") | value.startswith("{")
    return F.when(
        is_container, F.translate(value, _DEEP_BRACKETS, _BRACKETS)
    ).otherwise(value)


def unquoted(value: Column) -> Column:
    """Return decoded text for a string, null for JSON null, and raw JSON for any other value."""
    return F.when(is_string(value), _decode_string(value)).when(
        value != "null", as_written(value)
    )


def is_string(value: Column) -> Column:
    """Return whether a value is a JSON string."""
    return value.startswith('"')


def text_fields(value: Column, names: Sequence[str]) -> Column:
    """Return a struct of an object's named members, :func:`unquoted`; null for non-objects."""
    return _parse_record(value, value, names)


def parse_raw_fields(column: str, names: Sequence[str]) -> Column:
    """Return a string column's :func:`text_fields`; null unless it is exactly one valid object."""
    return _parse_record(F.col(column), checked_object(column), names)


def _parse_record(text: Column, value: Column, names: Sequence[str]) -> Column:
    """Parse simple, flat ``text`` with Spark's parser; evaluate ``value`` only as a fallback."""

    def extract_fields(obj: Column) -> Column:
        field_values = F.transform(
            F.array(*(member(obj, name) for name in names)), unquoted
        )
        record = let(
            field_values,
            lambda values: F.struct(
                *(values[i].alias(field) for i, field in enumerate(names))
            ),
        )
        return F.when(obj.startswith("{"), record)

    parsed = F.from_json(text, ", ".join(f"`{name}` string" for name in names))
    return F.when(text.rlike(_PLAIN_OBJECT), parsed).otherwise(
        let(value, extract_fields)
    )


def _decode_string(string: Column) -> Column:
    def unescape(chunk: Column) -> Column:
        return F.get_json_object(F.format_string('"%s"', chunk), "$")

    # Decode in chunks because the parser rejects very long strings. Never split a surrogate pair.
    chunk_pattern = r'(?:\\u[dD][89abAB]..\\u....|\\u....|\\.|[^"\\]){1,9999}+'
    chunks = F.transform(
        F.regexp_extract_all(string, F.lit(chunk_pattern), 0), unescape
    )
    decoded = F.when(string.contains("\\"), F.concat_ws("", chunks))
    return decoded.otherwise(F.btrim(string, F.lit('"')))


def _parser_accepts(text: Column) -> Column:
    """Check that Spark parses a sentinel after the text. Fast, but subject to parser limits."""
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit('{"text":'), text, F.lit(f',"{sentinel}":true}}'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped, f"{sentinel} boolean", strict_options)[
        sentinel
    ].isNotNull()


def _validate_by_depth(text: Column) -> Column:
    """Validate JSON by tracking bracket depth, as the fallback for :func:`checked_object`.

    The text is split before each opening and after each closing bracket. Sorting the fragments by
    depth reassembles each container with a placeholder 0 for every nested container, so a regex
    can validate the flattened containers. The leading 0 is the placeholder for the root value.
    """

    def count_opening(fragment: Column) -> Column:
        return fragment.rlike(r"\A[\[{]").cast("int")

    def is_closing(fragment: Column) -> Column:
        return fragment.endswith("]") | fragment.endswith("}")

    def validate(fragments: Column, depths_before: Column) -> Column:
        def build_entries(fragment: Column, index: Column) -> Column:
            placeholder = F.struct(
                depths_before[index],
                index,
                F.repeat(F.lit(" 0 "), count_opening(fragment)),
            )
            content = F.struct(
                depths_before[index] + count_opening(fragment), index, fragment
            )
            return F.array(
                *(entry.cast(_FRAGMENT_SCHEMA) for entry in (placeholder, content))
            )

        def mask_deep_brackets(fragment: Column, depth_before: Column) -> Column:
            is_deep = depth_before + count_opening(fragment) > _PATTERN_DEPTH
            return F.when(
                is_deep, F.translate(fragment, _BRACKETS, _DEEP_BRACKETS)
            ).otherwise(fragment)

        flattened = F.concat_ws(
            "", F.sort_array(F.flatten(F.transform(fragments, build_entries)))["text"]
        )
        is_valid = (F.concat_ws("", fragments) == text) & flattened.rlike(
            _FLAT_CONTAINERS
        )
        return F.when(
            is_valid,
            F.concat_ws("", F.zip_with(fragments, depths_before, mask_deep_brackets)),
        )

    def scan_and_validate(fragments: Column) -> Column:
        deltas = F.transform(
            fragments,
            lambda fragment: count_opening(fragment) - is_closing(fragment).cast("int"),
        )
        return let(
            exclusive_scan(deltas, lambda a, b: a + b),
            lambda depths: validate(fragments, depths),
        )

    fragment_pattern = rf"\G(?!\z)[\[{{]?+{_FILLER}(?:{_STRING}{_FILLER})*+[\]}}]?+"
    return let(
        F.regexp_extract_all(text, F.lit(fragment_pattern), 0), scan_and_validate
    )


def _text_from_path(value: Column, path: Sequence[str]) -> Column:
    """Return the suffix starting at the value at ``path``, avoiding a pass to find its end."""
    suffix_pattern = F.lit(rf"\A{''.join(map(_member_prefix_pattern, path))}((?s:.*))")
    return F.get(F.regexp_extract_all(value, suffix_pattern), 0) if path else value


def _member_prefix_pattern(name: str) -> str:
    """Build a regex matching an object up to a member's value, allowing escapes in its name."""
    name_pattern = "".join(
        rf"(?:\x{ord(char):02x}|\\u(?i:{ord(char):04x}))" for char in name
    )
    other_member = rf'(?!"{name_pattern}"){_STRING}{_SPACE}:{_SPACE}(?:{_value_pattern()}){_SPACE},{_SPACE}'
    return rf'\{{{_SPACE}(?:{other_member})*+"{name_pattern}"{_SPACE}:{_SPACE}'


def _parts(container: Column) -> Column:
    """Split an array into its elements, or an object into alternating names and values."""
    return F.regexp_extract_all(
        container, F.lit(rf"\G{_SPACE}[\[{{,:]{_SPACE}({_value_pattern()})")
    )


def _value_pattern() -> str:
    return rf"{_STRING}|[\w.+-]++|{_container_pattern(_PATTERN_DEPTH)}"


def _container_pattern(depth: int) -> str:
    inner = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf"[\[{{]{_FILLER}(?:(?:{_STRING}{inner}){_FILLER})*+[\]}}]"
