"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from stratafit.llm.spans import find_regex_matches

SPANS_TYPE = "array<struct<kind string, start int, end int>>"


class PiiRule(NamedTuple):
    """A regex ``pattern`` and its validator. Texts without the ``clue`` substring are skipped."""

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
RULES = (
    PiiRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiRule("ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    PiiRule("card", "", r"[0-9](?:[ -]?[0-9])++", _passes_luhn),
    PiiRule("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
)


def find_rule_spans(text: Column) -> Column:
    """Return the valid matches of all rules as ``SPANS_TYPE``, sorted by rule and then by start."""

    def apply_rule(rule: PiiRule) -> Column:
        matches = find_regex_matches(text, rule.pattern)
        valid_matches = F.filter(matches, lambda match: rule.is_valid(match["value"]))
        spans = transform(
            valid_matches, lambda x: struct(lit(rule.kind), x["start"], x["end"])
        )
        return when(text.contains(rule.clue), spans.cast(SPANS_TYPE)).otherwise(
            array().cast(SPANS_TYPE)
        )

    return concat(*map(apply_rule, RULES))


def classify_by_rule(value: Column) -> Column:
    """Return the kind of the first rule that fully matches and validates ``value``, or null."""
    return coalesce(
        *(
            when(
                value.rlike(rf"^(?:{rule.pattern})\z"),
                when(rule.is_valid(value), rule.kind),
            )
            for rule in RULES
        )
    )
