"""Detect credentials with regex rules and sliding-window entropy, using only Spark SQL."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tickertone.llm.expressions import to_column, let, regex_match_spans, prefix_scan


class Rule(NamedTuple):
    """A regex for a known secret format. ``group`` must capture at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy rule for runs of ``alphabet`` characters.

    A run is flagged as a secret if any ``window`` consecutive characters reach ``min_entropy``.
    """

    kind: str
    alphabet: str
    window: int
    min_entropy: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Entropy thresholds are in bits per character; about 95% of random windows reach them.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.55),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# Known false positives within a run: delimited words, plain numbers, UUIDs, integrity hashes, and
# delimited segments that contain a sequential alphabet or a placeholder.
ALLOW_LIST = (
    r"(?<![^/_-])(?:(?:[A-Z]?[a-z]{3,}+)++|[A-Z]{4,}+)(?![^/_-])",
    r"^\d+$",
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"^sha(1|256|384|512)-.*",
    r"(?<![^/_-])[^/_-]*?(?i:0123456789|abcdefghij|example|placeholder|dummy)[^/_-]*",
)

_FIXED_POINT = 1 << 30
_WINDOW_BATCH_SIZE = 4096


def secret_spans(
    text: Column | str,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Spans are sorted by start, then by the order of ``rules`` and ``classes``. Positions are
    zero-based code point offsets with an exclusive end. Every rule match is reported in full. A
    character class run is reported if it is not contained in another span and has a high-entropy
    window that does not overlap any ``allow_list`` match.

    Null or empty text yields no spans. Long text is scanned without truncation.
    """
    text = coalesce(to_column(text), lit(""))
    matches = [_find_rule_matches(text, rule) for rule in rules]
    matches += [
        _find_high_entropy_matches(text, char_class, allow_list)
        for char_class in classes
    ]
    kinds = lit([detector.kind for detector in (*rules, *classes)])

    def drop_nested_entropy_spans(spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
            return (span.rank < len(rules)) | (
                span.end > coalesce(get(max_ends, i - 1), lit(0))
            )

        max_ends_expr = prefix_scan(spans.end, greatest)
        return let(
            max_ends_expr,
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(max_ends, span, i)
            ),
        )

    sorted_spans = sort_array(
        concat(*map(_to_sortable_spans, matches, range(len(matches))))
    )
    filtered_spans = transform(
        let(sorted_spans, drop_nested_entropy_spans),
        lambda s: _struct(start=s.start, rank=s.rank, end=s.end),
    )
    return transform(
        sort_array(filtered_spans),
        lambda s: _struct(kind=kinds[s.rank], start=s.start, end=s.end),
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over all sliding windows of a string.

    The result is null if the string is shorter than one window. Entropy is
    log2(w) - sum(c * log2(c)) / w over the window's character counts c. Sliding the window changes
    two counts, so only two terms of the sum are updated. The sum uses fixed-point arithmetic.
    """
    window = char_class.window
    if not 1 <= window < 256:
        raise ValueError("A window has 1 to 255 characters.")
    terms = [round(c * math.log2(max(c, 1)) * _FIXED_POINT) for c in range(window + 1)]
    term_deltas = lit([next_term - term for term, next_term in pairwise(terms)])
    # Encode the counts as a string: Spark can replace a character, but not an array element.
    initial_state = _struct(
        counts=lit("\0" * len(char_class.alphabet)),
        total=lit(0).cast("long"),
        lowest=lit(None).cast("long"),
    )

    def update_state(state: Column, event: Column) -> Column:
        old_count = F.ascii(substr(state.counts, event.symbol, lit(1)))
        new_count = old_count + event.change
        total = state.total + event.change * term_deltas[least(old_count, new_count)]
        return _struct(
            counts=overlay(state.counts, char(new_count), event.symbol),
            total=total,
            lowest=least(state.lowest, when(event.fills, total)),
        )

    def compute_min_sum(symbols: Column) -> Column:
        def build_events(symbol: Column, i: Column) -> Column:
            add_event = _struct(symbol=symbol, change=lit(1), fills=i >= window - 1)
            remove_event = _struct(
                symbol=symbols[i - window], change=lit(-1), fills=lit(False)
            )
            return when(i < window, array(add_event)).otherwise(
                array(remove_event, add_event)
            )

        return aggregate(
            flatten(transform(symbols, build_events)), initial_state, update_state
        ).lowest

    chars = regexp_extract_all(candidate, lit("."), 0)
    symbols = transform(chars, lambda c: position(c, lit(char_class.alphabet)))
    return math.log2(window) - let(symbols, compute_min_sum) / (window * _FIXED_POINT)


def _find_rule_matches(text: Column, rule: Rule) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    return F.filter(regex_match_spans(text, rule.pattern), is_long_enough)


def _find_high_entropy_matches(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    # Overlapping chunks cover every window while bounding memory use on very long runs.
    max_chunk_length = _WINDOW_BATCH_SIZE + char_class.window - 1
    chunk_pattern = (
        f"(?=(.{{{char_class.window},{max_chunk_length}}})).{{1,{_WINDOW_BATCH_SIZE}}}"
    )

    def is_secret(match: Column) -> Column:
        # Mask allow-listed substrings with a newline, which no chunk can span.
        masked_value = regexp_replace(match.value, allow_pattern, "\n")
        return exists(
            regexp_extract_all(masked_value, lit(chunk_pattern), 1),
            lambda chunk: peak_entropy(chunk, char_class) >= char_class.min_entropy,
        )

    candidates = regex_match_spans(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    return F.filter(candidates, is_secret)


def _to_sortable_spans(spans: Column, rank: int) -> Column:
    """Convert spans to structs that sort by start, then by descending length, then by ``rank``."""
    return transform(
        spans,
        lambda s: _struct(start=s.start, shortness=-s.end, rank=lit(rank), end=s.end),
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
