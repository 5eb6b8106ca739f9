"""Column expression helpers for scanning and rewriting text with built-in Spark array functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array in log n passes, doubling the stride each pass."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(passes, items, scan_pass)

    return let(values, scan)


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping match.

    Offsets are zero-based code point positions, with ``end`` exclusive. They are prefix sums of the
    match and gap lengths, so the text is scanned at most twice.
    """

    def to_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        lengths = zip_with(
            gaps.otherwise(matches),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return zip_with(matches, prefix_scan(lengths), to_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    parts = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(parts, "")
