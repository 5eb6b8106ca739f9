"""Reprocess the rows rejected by a validated import.

Most rejects are valid rows whose parent company or post was rejected. A repair therefore runs in
dependency order: corrected parents are written first, then their orphaned rows are revalidated.
The original import rejects are left unchanged; outstanding rejects go to a separate table.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame

from tickertone.functions import named_columns
from tickertone.ingest.dumps import (
    RULES,
    parents_first,
    get_rejects_table,
    read_parent_tables,
)
from tickertone.operators.constraints import (
    content_hash,
    find_violations,
    split_by_faults,
    with_row_ids,
)
from tickertone.operators.keys import skew_safe_join, union_by_name
from tickertone.runtime import settled
from tickertone.schemas import STORED_SCHEMAS, columns
from tickertone.sources.table import empty_dataframe
from tickertone.sources.warehouse import Warehouse

_IS_MISSING_PARENT = "reason = 'missing_parent'"
_ROW_KEY = ["table_name", "row_id"]
_BLOCKED_COUNT_COLUMNS = ("n_bars", "n_posts", "n_analyses")


def find_blocking_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rejected or missing root row of each cascade, with counts of the rows it blocks.

    Analyses of an orphaned post count toward its company. If several rows with the same ID were
    rejected for their own violations, the alphabetically first reason is reported.
    """
    _require_import(warehouse)
    rejects = {name: get_rejects_table(warehouse, name).read() for name in RULES}
    orphan_posts_df = (
        rejects["tweet_headline"]
        .filter(_IS_MISSING_PARENT)
        .select("tweet_id", "company_id")
    )
    analysis_counts_df = (
        rejects["analysis"].filter(_IS_MISSING_PARENT).groupBy("tweet_id").count()
    )
    post_counts_df = orphan_posts_df.join(
        analysis_counts_df, "tweet_id", "full"
    ).selectExpr(
        "if(company_id IS NULL, 'tweet_headline', 'company') AS table_name",
        "coalesce(company_id, tweet_id) AS row_id",
        "0 AS n_bars",
        "int(company_id IS NOT NULL) AS n_posts",
        "coalesce(count, 0) AS n_analyses",
    )
    bar_counts_df = (
        rejects["price"]
        .filter(_IS_MISSING_PARENT)
        .selectExpr("'company'", "company_id", "1", "0", "0")
    )
    sums = named_columns(**{name: f"sum({name})" for name in _BLOCKED_COUNT_COLUMNS})
    blocked_counts_df = (
        post_counts_df.union(bar_counts_df).groupBy(*_ROW_KEY).agg(*sums)
    )

    parent_rejects_df = union_by_name(
        rejects[name].selectExpr(
            f"'{name}' AS table_name", f"{key} AS row_id", "reason"
        )
        for name, key in (("company", "company_id"), ("tweet_headline", "tweet_id"))
    )
    invalid_parents_df = parent_rejects_df.filter("reason != 'repeated_id'")
    reasons_df = invalid_parents_df.groupBy(*_ROW_KEY).agg(
        *named_columns(reason="min(reason)")
    )
    return blocked_counts_df.join(reasons_df, _ROW_KEY, "left").selectExpr(
        *_ROW_KEY, "coalesce(reason, 'absent') AS reason", *_BLOCKED_COUNT_COLUMNS
    )


def repair_dump(warehouse: Warehouse, corrections: Mapping[str, DataFrame]) -> None:
    """Replace rejected rows with ``corrections`` by ID, and write the rows that are now valid.

    Corrections that violate a constraint are rejected, and those identical to a stored row are
    skipped. Rerunning with the same corrections is therefore safe and resumes an interrupted
    repair. A correction without an ID raises ``ValueError`` before anything is changed.
    """
    _require_import(warehouse)
    correction_dfs = {
        name: empty_dataframe(warehouse.spark, STORED_SCHEMAS[name]) for name in RULES
    }
    with ExitStack() as stack:
        # Materialize the corrections: they are reused and may come from an expensive query.
        for name, df in corrections.items():
            key = RULES[name].key
            materialized = settled(
                df.selectExpr(*columns(name)), n_unnamed=f"count_if({key} IS NULL)"
            )
            correction_dfs[name], metrics = stack.enter_context(materialized)
            if metrics["n_unnamed"]:
                raise ValueError(f"Every correction of {name} needs a {key}.")
        with warehouse.lock("company"), warehouse.lock("price"), warehouse.lock(
            "tweet_headline"
        ):
            parents_first(
                warehouse.spark,
                lambda name: _repair_table(warehouse, name, correction_dfs[name]),
            )


def _require_import(warehouse: Warehouse) -> None:
    for name, table in warehouse.tables.items():
        if not (table.exists() and get_rejects_table(warehouse, name).exists()):
            raise FileNotFoundError(
                f"No validated import has finished in {warehouse.folder}."
            )


def _repair_table(warehouse: Warehouse, name: str, corrections_df: DataFrame) -> None:
    """Apply corrections to one table and revalidate its orphaned rows.

    Rows are written before they are removed from the rejects, so an interruption loses no data.
    """
    constraints = RULES[name]
    table = warehouse.tables[name]
    key = RULES[name].key
    _, unrepaired_rejects = warehouse.dump_rejects(name)
    rejects_df = get_rejects_table(warehouse, name).read()
    uncorrected_df = skew_safe_join(
        rejects_df, corrections_df.select(key).distinct(), [key], "left_anti"
    )
    orphans_df = uncorrected_df.filter(_IS_MISSING_PARENT).drop("reason")
    candidates_df = with_row_ids(
        orphans_df.union(corrections_df.to(orphans_df.schema)), constraints
    )
    with settled(candidates_df, first=f"min({key})", last=f"max({key})") as (
        df,
        id_range,
    ):
        if id_range["first"] is None:
            return
        violations = find_violations(
            df, constraints, read_parent_tables(warehouse, name), table.read()
        )
        with split_by_faults(df, violations) as (valid_df, invalid_df):
            warehouse.extend(name, valid_df)
            stored_df = table.read().filter(
                f"{key} BETWEEN {id_range['first']}L AND {id_range['last']}L"
            )
            failed_df = _new_or_changed_rows(
                invalid_df, stored_df.select(*orphans_df.columns), key
            )
            unrepaired_rejects.replace(
                uncorrected_df.filter(f"NOT {_IS_MISSING_PARENT}").unionByName(
                    failed_df
                )
            )


def _new_or_changed_rows(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` that have no identical row in ``stored_df``.

    Only the key and content hash of the stored rows are shuffled.
    """
    stored_hashes_df = stored_df.selectExpr(key, f"{content_hash(stored_df)} AS digest")
    hashed_df = df.selectExpr("*", f"{content_hash(stored_df)} AS digest")
    return hashed_df.join(stored_hashes_df, [key, "digest"], "left_anti").drop("digest")
