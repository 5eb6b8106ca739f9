"""Numeric expressions for prices, sentiment labels and min-max scaling."""

LABELS = ("positive", "neutral", "negative")

# Scaling and correlation treat values that differ by less than this as equal.
FLAT_TOLERANCE = 1e-9


def polarity(label: str) -> str:
    """Map the exact labels ``positive``, ``neutral``, ``negative`` to 1, 0, -1; otherwise null."""
    return f"CASE {label} WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END"


def is_known_label(label: str) -> str:
    """Check whether a label exactly matches one of ``LABELS``; false for null."""
    return f"({label} IS NOT NULL AND {label} IN {LABELS})"


def mean(total: str, count: str) -> str:
    """Return ``total / count`` as an unrounded double, or null if ``count`` is zero.

    Prices are summed as exact decimals first, so their mean does not depend on row order.
    """
    return f"try_divide(double({total}), double({count}))"


def to_cents(price: str) -> str:
    """Round a price to two decimals, half away from zero; null on NaN or overflow."""
    return f"try_cast({price} AS DECIMAL(12, 2))"


def overflows_cents(price: str) -> str:
    """Check if a price is infinite or overflows DECIMAL(12, 2). Null and NaN count as missing."""
    return f"({price} IS NOT NULL AND NOT isnan({price}) AND abs({price}) >= 9999999999.995D)"


def valid_price_or_null(price: str) -> str:
    """Return the price, or null if it is NaN, infinite or at least 10^10 in magnitude."""
    return f"CASE WHEN abs({price}) < 1e10 THEN {price} END"


def span(column: str) -> str:
    """Return the range ``<column>_high - <column>_low``, or 1 for a constant column."""
    value_range = f"{column}_high - {column}_low"
    return f"if({value_range} < {FLAT_TOLERANCE}, 1, {value_range})"


def scale(column: str, value: str | None = None) -> str:
    """Min-max scale ``value`` (default: the column itself) using the column's bounds."""
    return f"(({value or column} - {column}_low) / {span(column)})"


def unscale(column: str, value: str) -> str:
    """Map a scaled ``value`` back to the units of ``column``."""
    return f"(({value}) * {span(column)} + {column}_low)"
