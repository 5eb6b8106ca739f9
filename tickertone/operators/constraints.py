"""Find rows that violate relational constraints and report the first rule each one fails.

Each rule is evaluated on a few narrow columns and identifies rows by the row id column ``mark``.
Full rows are therefore only joined to the list of violations, on a unique key.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    expr,
    get,
    lit,
    struct,
)

from tickertone.functions import named_columns
from tickertone.operators.keys import find_dangling_references, union_by_name
from tickertone.runtime import settled

# Number of salt buckets for the child rows of one parent key.
_CHILD_SALT_BUCKETS = 256
# Each row's reason code takes four bits; codes of adjacent rows are packed into blocks of 64-bit words.
_CODE_BITS, _WORD_ROWS, _BLOCK_WORDS = 4, 16, 64
_MAX_REASONS = 2**_CODE_BITS - 1
_BLOCK = f"mark DIV {_WORD_ROWS * _BLOCK_WORDS}"
# Maximum number of violation blocks to broadcast: about 85 MB, covering up to 150 million rows.
_SMALL_VIOLATION_COUNT = 150_000
_VIOLATIONS_PER_TASK = 500_000


@dataclass(frozen=True)
class TableConstraints:
    """The constraints of one table.

    ``key`` is the non-null, unique primary key. ``unique`` maps other unique columns to the
    rejection reason for a duplicate, and ``parents`` maps foreign keys to the tables they reference.
    """

    key: str
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    unique: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)


def content_hash(df: DataFrame) -> str:
    """Return a SQL expression that hashes all columns, including which of them are null."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in df.columns)})"


def with_row_ids(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Add a row id, ``mark``, unique even for identical rows. Materialise the result before reuse."""
    if constraints.key not in df.columns:
        raise ValueError(f"The rows have no column {constraints.key}.")
    return df.selectExpr("*", "monotonically_increasing_id() AS mark")


def find_violations(
    marked: DataFrame,
    constraints: TableConstraints,
    parent_tables: Mapping[str, DataFrame],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``mark`` and ``reason`` for each invalid row, given the valid rows in ``parent_tables``.

    In order of precedence, the reasons are ``missing_value``, ``too_long``, ``repeated_id`` (all but
    the first well-formed row per key), those of the ``unique`` columns (all but the smallest key),
    and ``missing_parent``. As in SQL, nulls violate neither unique nor foreign key constraints. Rows
    in ``existing_df`` take precedence over incoming rows with the same key or unique value.
    """
    is_incomplete = " OR ".join(
        f"{name} IS NULL" for name in (constraints.key, *constraints.required)
    )
    length_checks = [
        f"length({name}) > {limit:d}" for name, limit in constraints.max_lengths.items()
    ]
    is_too_long = f"({' OR '.join(['false', *length_checks])}) IS TRUE"
    well_formed = marked.filter(f"NOT ({is_incomplete} OR {is_too_long})")

    duplicates = _find_unique_violations(
        well_formed, constraints.key, constraints.key, existing_df
    )
    checks = [
        ("missing_value", marked.filter(is_incomplete)),
        ("too_long", marked.filter(is_too_long)),
        ("repeated_id", duplicates),
    ]
    for name, reason in constraints.unique.items():
        candidates = well_formed.filter(f"{name} IS NOT NULL").join(
            duplicates.select("mark"), "mark", "left_anti"
        )
        checks.append(
            (
                reason,
                _find_unique_violations(candidates, name, constraints.key, existing_df),
            )
        )
    for name, parent in constraints.parents.items():
        checks.append(
            (
                "missing_parent",
                _find_foreign_key_violations(well_formed, parent_tables[parent], name),
            )
        )

    violations = union_by_name(
        df.selectExpr("mark", f"{i} AS rule") for i, (_, df) in enumerate(checks)
    )
    reasons = lit([reason for reason, _ in checks])
    return violations.groupBy("mark").agg(reasons[F.min("rule")].alias("reason"))


@contextmanager
def split_by_faults(
    marked: DataFrame, found: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid rows, and the invalid rows listed in ``found`` with their ``reason``.

    Use both results inside the ``with`` block. If the bit-packed violations can be broadcast, no
    full row is shuffled or materialised again. Otherwise that happens once, for both results.
    """
    spark = marked.sparkSession

    def split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter("reason IS NULL").drop("reason"), df.filter(
            "reason IS NOT NULL"
        )

    size_metrics = {
        "n_faults": "count(*)",
        "n_blocks": f"approx_count_distinct({_BLOCK})",
    }
    with settled(found, **size_metrics, reasons="to_json(collect_set(reason))") as (
        violations,
        metrics,
    ):
        reasons = json.loads(metrics["reasons"])
        if (
            metrics["n_blocks"] <= _SMALL_VIOLATION_COUNT
            and len(reasons) <= _MAX_REASONS
        ):
            yield split_valid_invalid(
                _with_packed_reasons(marked, violations, reasons).drop("mark")
            )
            return
        # A hash join avoids sorting full rows. Its hash tables cannot spill, so keep partitions small.
        n_partitions = math.ceil(metrics["n_faults"] / _VIOLATIONS_PER_TASK)
        repartitioned = violations.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), "mark"
        )
        validated = marked.join(
            repartitioned.hint("shuffle_hash"), "mark", "left"
        ).drop("mark")
        with settled(validated) as (materialised, _):
            yield split_valid_invalid(materialised)


def _with_packed_reasons(
    marked: DataFrame, violations: DataFrame, reasons: list[str]
) -> DataFrame:
    """Add ``reason`` using a bit-packed broadcast whose size does not depend on the violation rate.

    A row's code is the 1-based index of its reason in ``reasons``, or 0 if the row is valid.
    """
    reason_array = lit(reasons).cast("array<string>")
    word_index = f"int(mark DIV {_WORD_ROWS} % {_BLOCK_WORDS})"
    shift = f"int(mark % {_WORD_ROWS}) * {_CODE_BITS}"
    ordered_words = (
        f"transform(sequence(0, {_BLOCK_WORDS - 1}), n -> try_element_at(words, n))"
    )
    blocks = (
        violations.withColumn("code", array_position(reason_array, col("reason")))
        .groupBy(*named_columns(fault_block=_BLOCK, word=word_index))
        .agg(*named_columns(codes=f"bit_or(shiftleft(code, {shift}))"))
        .groupBy("fault_block")
        .agg(
            *named_columns(words="map_from_entries(collect_list(struct(word, codes)))")
        )
        .selectExpr("fault_block", f"{ordered_words} AS fault_words")
    )
    reason_index = expr(
        f"int(shiftright(fault_words[{word_index}], {shift}) & {_MAX_REASONS}) - 1"
    )
    joined = marked.join(broadcast(blocks), expr(f"{_BLOCK} = fault_block"), "left")
    return joined.select(
        *marked.columns, get(reason_array, reason_index).alias("reason")
    )


def _find_unique_violations(
    df: DataFrame, column: str, key: str, existing_df: DataFrame | None
) -> DataFrame:
    """Return the ``mark`` of each row whose ``column`` duplicates an earlier or existing row's.

    Only rows with a duplicated value are ranked, by key and then by content hash, so the row
    that is kept does not depend on read order.
    """
    duplicate_values = (
        df.groupBy(column).count().filter("count > 1").selectExpr(f"{column} AS shared")
    )
    digest = f"{content_hash(df.drop('mark'))} AS digest"
    projected = df.selectExpr(*dict.fromkeys([column, key]), digest, "mark")
    # As in ``skew_safe_join``, the hash lets a skewed key be split, but here it adds no column to shuffle.
    candidates = projected.join(
        duplicate_values, expr(f"{column} = shared AND hash({column}) = hash(shared)")
    )
    first_ids = candidates.groupBy(column).agg(
        F.min(struct(key, "digest", "mark")).mark.alias("first")
    )
    joined = candidates.join(
        first_ids.select("first"), col("mark") == col("first"), "left"
    )
    duplicates = joined.filter("first IS NULL").select("mark")
    if existing_df is None:
        return duplicates
    return duplicates.union(
        df.join(existing_df.select(column), column, "left_semi").select("mark")
    )


def _find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose non-null ``key`` has no parent, salting the join to avoid skew."""
    salt = f"pmod(mark, {_CHILD_SALT_BUCKETS}) AS salt"
    salted = child_df.filter(f"{key} IS NOT NULL").selectExpr("mark", key, salt)
    salts_by_key = salted.groupBy(key).agg(collect_set("salt").alias("salts"))
    unmatched = find_dangling_references(salts_by_key, parent_df, key).selectExpr(
        key, "explode(salts) AS salt"
    )
    return salted.join(unmatched, [key, "salt"], "left_semi")
