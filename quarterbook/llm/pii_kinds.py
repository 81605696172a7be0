"""PII entity types, with their regex patterns and match validators.

The patterns use possessive quantifiers and lookbehinds. These do not change the matches, but
prevent quadratic backtracking and stack overflows on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EntityType:
    """A type of protected entity.

    ``needs`` is a character class used as a prefilter: every match must contain one of its
    characters, and texts without any are skipped. ``identity`` normalises a match so that different
    representations of the same entity compare equal.
    """

    name: str
    pattern: str
    needs: str = r"\s\S"
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), to_luhn_value)
    passes_luhn = F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


STANDARD_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "0-9", _has_valid_octets),
    EntityType(
        "card", r"[0-9](?:[ -]?[0-9]){11,}+", "0-9", _is_card_number, _extract_digits
    ),
    EntityType(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "0-9", _has_phone_length, _extract_digits
    ),
)
