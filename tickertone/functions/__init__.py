"""Scalar expressions evaluated natively by Spark.

Each function takes column names or Spark SQL expressions and returns a Spark SQL expression, so
they can be nested and passed to ``selectExpr``, ``where`` and ``functions.expr``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``agg`` and ``select``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def first_matching_rule(**rules: str) -> str:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return f"CASE {branches} END"


def forward_fill_array(values: str) -> str:
    """Forward-fill the nulls in an array, doubling the lookback distance on each pass."""
    passes = f"sequence(0, int(log2(coalesce(array_size({values}), 0) + 1)))"
    fill_step = "transform(known, (own, i) -> coalesce(own, get(known, i - shiftleft(1, pass))))"
    return f"aggregate({passes}, {values}, (known, pass) -> {fill_step})"
