"""Import a dump of the four tables, validating constraints that the files cannot enforce.

Parent tables are written before their children are validated, so rejections cascade from a company
to its bars and posts, and from a post to its analyses.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.constraints import (
    TableConstraints,
    content_hash,
    find_violations,
    split_by_faults,
    with_row_ids,
)
from tickertone.operators.keys import union_by_name
from tickertone.runtime import settled, run_concurrently
from tickertone.schemas import MAX_NAME_LENGTH, MAX_SECTOR_LENGTH, MAX_TICKER_LENGTH
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse

RULES = {
    "company": TableConstraints(
        "company_id",
        required=["company_name", "ticker_symbol"],
        max_lengths={
            "ticker_symbol": MAX_TICKER_LENGTH,
            "company_name": MAX_NAME_LENGTH,
            "sector": MAX_SECTOR_LENGTH,
        },
        unique={"ticker_symbol": "repeated_ticker"},
    ),
    "price": TableConstraints(
        "price_id", required=["bar_time"], parents={"company_id": "company"}
    ),
    "tweet_headline": TableConstraints(
        "tweet_id", required=["post_time"], parents={"company_id": "company"}
    ),
    "analysis": TableConstraints("analysis_id", parents={"tweet_id": "tweet_headline"}),
}


def get_rejects_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of outstanding dump rejects for ``name``: full rows plus a ``reason``."""
    import_rejects, unrepaired_rejects = warehouse.dump_rejects(name)
    return unrepaired_rejects if unrepaired_rejects.exists() else import_rejects


def parents_first(
    spark: SparkSession, step: Callable[[str], None], name: str = "company"
) -> None:
    """Apply ``step`` to a table and then to its dependents, processing siblings concurrently."""
    step(name)
    children = [
        child
        for child, constraints in RULES.items()
        if name in constraints.parents.values()
    ]
    run_concurrently(
        spark, *(partial(parents_first, spark, step, child) for child in children)
    )


def read_parent_tables(warehouse: Warehouse, name: str) -> dict[str, DataFrame]:
    """Read the current rows of each table that ``name`` references by foreign key."""
    return {
        parent: warehouse.tables[parent].read()
        for parent in RULES[name].parents.values()
    }


def import_dump(warehouse: Warehouse, dump: Mapping[str, DataFrame]) -> None:
    """Write each row of the dump to either its target table or the matching rejects table.

    Rerunning with the same dump, in any row order, resumes an interrupted import without writing
    duplicates. If the warehouse holds any other data, it is left unchanged and an error is raised.
    """
    with warehouse.lock("set-up"):
        for name, table in warehouse.tables.items():
            if (
                table.version().writes
                and not get_rejects_table(warehouse, name).exists()
            ):
                raise FileExistsError(
                    f"{table.path} holds rows that no validated import stored."
                )
        parents_first(
            warehouse.spark, lambda name: _import_table(warehouse, name, dump[name])
        )


def import_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``row_id`` and rejection ``reason`` (null if stored) for every row."""
    return union_by_name(
        table.read().selectExpr(
            f"'{name}' AS table_name", f"{constraints.key} AS row_id", reason
        )
        for name, constraints in RULES.items()
        for table, reason in (
            (warehouse.tables[name], "string(NULL) AS reason"),
            (get_rejects_table(warehouse, name), "reason"),
        )
    )


def _import_table(warehouse: Warehouse, name: str, dump_df: DataFrame) -> None:
    """Import one table, reading its dump only once.

    Rejects are written first and record the fingerprint of the source dump.
    """
    constraints = RULES[name]
    table = warehouse.tables[name]
    import_rejects, unrepaired_rejects = warehouse.dump_rejects(name)
    fingerprint_expr = f"concat_ws(':', count(*), sum(CAST({content_hash(dump_df)} AS DECIMAL(28, 0))))"
    with settled(with_row_ids(dump_df, constraints), fingerprint=fingerprint_expr) as (
        df,
        metrics,
    ):
        fingerprints = [metrics["fingerprint"]]
        if import_rejects.exists() and import_rejects.version().covers != fingerprints:
            raise FileExistsError(f"{table.path} was imported from another dump.")
        if table.version().writes or unrepaired_rejects.exists():
            return
        violations = find_violations(
            df, constraints, read_parent_tables(warehouse, name)
        )
        with split_by_faults(df, violations) as (valid_df, invalid_df):
            if not import_rejects.exists():
                import_rejects.append(invalid_df, covers=fingerprints)
            warehouse.fill(name, valid_df)
