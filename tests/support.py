"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickertone.plans.sql import expand_subqueries
from tickertone.runtime import session_builder
from tickertone.schemas import SCHEMAS

# Disable auto-broadcast and AQE so that small tables get the same plan as large ones.
STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def start_session() -> SparkSession:
    """Start a local SparkSession that retries failed tasks once and uses a time zone with DST.

    The remaining settings only speed up the test suite's many small jobs.
    """
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=384m -XX:+UseParallelGC"
        ),
    }
    return (
        session_builder("tests").master("local[4,2]").config(map=settings).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def results_limited_to(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the driver result size so stages returning more than ``n_bytes`` fail."""
    spark_conf = spark.sparkContext._jsc.sc().conf()
    key = "spark.driver.maxResultSize"
    original_limit = spark_conf.get(key, "1g")
    try:
        spark_conf.set(key, f"{n_bytes}b")
        yield
    finally:
        spark_conf.set(key, original_limit)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def scan_metrics(df: DataFrame) -> list[dict[str, int]]:
    """Return per-scan metrics for a collected DataFrame. AQE must be off, as it hides scan nodes."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    metric_names = "numFiles", "numOutputRows"
    return [
        {name: metrics.apply(name).value() for name in metric_names}
        for metrics in leaf_metrics
    ]


def sample_tables_dir(scale: str) -> str:
    """Return the directory of generated tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(text: str) -> datetime:
    """Parse a string like ``04-05 09:30`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def on(text: str) -> date:
    """Parse a string like ``04-05`` as a date in 2024."""
    return at(text).date()


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Missing trailing values become null, and decimal prices may be given as ints or floats.
    """
    columns = {}
    for i, field in enumerate(SCHEMAS[table_name].split(", ")):
        column, data_type = field.split()
        values = [row[i] if i < len(row) else None for row in rows]
        input_type = (
            pa.float64() if data_type.startswith("decimal") else _ARROW_TYPES[data_type]
        )
        columns[column] = pa.array(values, input_type).cast(_ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(source_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.pop(name, [])), source_dir / f"{name}.parquet"
        )
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a source directory, expanding any references to library queries."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(expand_subqueries(sql)))


def collect_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(result)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, source_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(source_dir, sql)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, expected, ordered)
