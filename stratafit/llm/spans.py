"""Column expressions for text spans, given as half-open ``[start, end)`` code point ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive Hillis-Steele scan of an array. ``combine`` must be associative."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array) - 1, lit(1)) + 0.5).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind_once(values, scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus the text ``before`` and ``after`` it up
    to the neighbouring matches. Offsets are cumulative sums of the gap and match lengths.
    """

    def build_matches(parts: Column) -> Column:
        gaps, values = parts["gaps"], parts["values"]
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind_once(
            struct(gaps.alias("gaps"), values.alias("values")), build_matches
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. Overlapping spans merge and use the first's replacement."""

    def rewrite(sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(entry: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substr(text, prev_end + 1, entry["start"] - prev_end)
            return when(
                entry["start"] >= prev_end, concat(gap, replacement(entry["span"]))
            )

        suffix = substr(text, coalesce(array_max(max_ends), lit(0)) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def with_sort_key(span: Column) -> Column:
        return struct(span["start"].alias("start"), -span["end"], span.alias("span"))

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            sorted_spans["span"]["end"], lambda acc, x: greatest(acc, x)
        )
        return bind_once(max_ends, lambda ends: rewrite(sorted_spans, ends))

    rewritten = bind_once(sort_array(transform(spans, with_sort_key)), replace_sorted)
    return when(size(spans) > 0, rewritten).otherwise(text)
