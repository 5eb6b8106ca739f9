"""Versioned Parquet tables with atomic commits.

Spark's built-in ``append`` can leave partial output behind, and ``overwrite`` deletes the old rows
before the new ones exist. Here, each write goes to a new subfolder that becomes part of the table
only once a small version file is committed. Data is never deleted, so in-flight reads stay valid.
Concurrency control is optimistic: each version has a fixed file name, so when two writers start
from the same version, one commits and the other gets an error.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickertone.runtime import ObservedMetrics, new_folder, run_concurrently
from tickertone.sources.folder import Folder

VERSIONS = "_versions"

# Dates or ISO date strings. Strings avoid calendar conversion when collected from Spark.
Days = Collection[date | str]
# Statistics per write subfolder, oldest first: ``n_rows`` and the max of each id and of ``day``.
Writes = dict[str, dict[str, int | str | None]]


class Batch(NamedTuple):
    """Identifies a batch from a ``writer``, such as a stream, that delivers batches in order."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    ``highest`` holds the high-water mark of each id column. For a derived table, ``covers`` lists
    the upstream writes it reflects. ``writer`` and ``last_batch`` identify the last appended batch.
    """

    number: int = 0
    schema: str = ""
    writes: Writes = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)
    covers: list[str] = field(default_factory=list)
    writer: str | None = None
    last_batch: int = -1


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def days_of(time_column: str) -> str:
    """Return a SQL aggregate that collects a time column's distinct dates as ISO strings."""
    return f"collect_set(string(date({time_column})))"


class Table:
    """A table at ``path`` with atomic ``append`` and ``replace``.

    With a ``time_column``, files are partitioned by month and sorted by day, so date filters prune
    earlier writes, partitions and row groups, and writes need no shuffle. The max of each of the
    ``id_columns`` is recorded on write, so assigning new ids needs no scan. An append is
    idempotent when its ``batch`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        time_column: str | None = None,
        id_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.time_column = time_column
        self._id_columns = id_columns
        self._versions = Folder(spark, f"{self.path}/{VERSIONS}")
        self._last_seen = Version()

    def version(self) -> Version:
        """Return the latest version, whose number is 0 if the table does not exist yet.

        Version numbers are contiguous, so an exponential search finds it without listing files.
        """
        latest = self._last_seen
        number, step = latest.number, 1
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > latest.number:
            latest = Version(
                **json.loads(self._versions.read_text(_version_file_name(number)))
            )
            self._last_seen = latest
        return latest

    def exists(self) -> bool:
        return self.version().number > 0

    def highest(self, id_column: str) -> int:
        """Return the high-water mark of an id column, which is at least 0."""
        return self.version().highest.get(id_column, 0)

    def has_batch(self, batch: Batch) -> bool:
        """Return whether a batch was already appended. Raise if it is from a different writer."""
        version = self.version()
        if version.writer not in (None, batch.writer):
            raise ValueError(
                f"{self.path} is fed by {version.writer}, not {batch.writer}. A stream whose "
                "progress folder was reset needs a new output folder."
            )
        return batch.number <= version.last_batch

    def ending_before(self, column: str, lower_bound: int | str) -> set[str]:
        """Return the writes whose max ``column`` is below ``lower_bound``, for data skipping."""
        max_by_write = {
            write: stats.get(column) for write, stats in self.version().writes.items()
        }
        return {
            write
            for write, max_value in max_by_write.items()
            if max_value is not None and max_value < lower_bound
        }

    def folders(self) -> list[str]:
        """Return the data subfolders of the current version, for external readers."""
        return [f"{self.path}/{write}" for write in self.version().writes]

    def unused_folders(self) -> list[str]:
        """Return the subfolders of replaced, empty or failed writes, which can be deleted."""
        version = self.version()
        in_flight_prefix = f"write={version.number + 1:010d}"
        subfolders = Folder(self.spark, self.path).names("write=*")
        return [
            f"{self.path}/{n}"
            for n in subfolders
            if n not in version.writes and n < in_flight_prefix
        ]

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(Version(1, schema))

    def read(
        self,
        days: Days | None = None,
        *,
        since: date | None = None,
        skipping: Collection[str] = (),
    ) -> DataFrame:
        """Read the current snapshot.

        ``days`` and ``since`` filter by date, and ``skipping`` lists writes to exclude.
        """
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        schema = f"{version.schema}, write string"
        internal_columns = ["write"]
        if self.time_column:
            schema += ", day date, month date"
            internal_columns += ["day", "month"]
        if days or since:
            skipping = {
                *skipping,
                *self.ending_before("day", min(map(str, days or [since]))),
            }
        writes = [write for write in version.writes if write not in skipping]
        if not writes or (days is not None and not days):
            return empty_dataframe(self.spark, schema).drop(*internal_columns)
        df = self._scan(writes, schema)
        if days:
            months = {f"{str(day)[:-2]}01" for day in days}
            df = df.filter(
                f"month IN ({_date_literals(months)}) AND day IN ({_date_literals(days)})"
            )
        if since:
            df = df.filter(
                f"month >= DATE'{since.replace(day=1)}' AND day >= DATE'{since}'"
            )
        return df.drop(*internal_columns)

    def read_above(self, id_column: str, last_seen_id: int) -> DataFrame:
        """Read rows with an id above ``last_seen_id``, without listing writes that have none."""
        pruned_df = self.read(skipping=self.ending_before(id_column, last_seen_id + 1))
        return pruned_df.filter(f"{id_column} > {last_seen_id:d}L")

    def append(
        self, df: DataFrame, batch: Batch | None = None, covers: list[str] | None = None
    ) -> int:
        """Append rows and return their count. No version is committed if nothing changes."""
        base_version = self.version()
        schema = schema_of(df)
        if batch and self.has_batch(batch):
            return 0
        if base_version.number and schema.replace(
            "`", ""
        ) != base_version.schema.replace("`", ""):
            raise ValueError(
                f"{self.path} holds ({base_version.schema}), not ({schema})."
            )
        new_version = self._write(df, base_version, base_version.writes)
        if batch:
            new_version = replace(
                new_version, writer=batch.writer, last_batch=batch.number
            )
        if covers is not None:
            new_version = replace(new_version, covers=covers)
        if not base_version.number or new_version != replace(
            base_version, number=new_version.number, schema=schema
        ):
            self._commit(new_version)
        return _count_rows(new_version.writes) - _count_rows(base_version.writes)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from this table."""
        self._commit(replace(self._write(df, self.version(), {}), covers=[]))

    def compact(
        self, max_writes: int = 1, fold: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the recent small writes into one if the write count exceeds ``max_writes``.

        A write larger than all later ones combined is retained, so each row is rewritten only a
        logarithmic number of times. ``fold`` optionally aggregates the compacted rows.
        """
        base_version = self.version()
        retained_writes = {}
        n_later_rows = _count_rows(base_version.writes)
        for write, stats in base_version.writes.items():
            n_later_rows -= stats["n_rows"]
            if stats["n_rows"] <= n_later_rows:
                break
            retained_writes[write] = stats
        if len(base_version.writes) > max(max_writes, len(retained_writes)):
            df = self.read(skipping=retained_writes)
            self._commit(
                self._write(fold(df) if fold else df, base_version, retained_writes)
            )

    def _scan(self, writes: list[str], schema: str) -> DataFrame:
        folders = [f"{self.path}/{write}" for write in writes]
        return self.spark.read.load(folders, "parquet", schema, basePath=self.path)

    def _write(
        self, df: DataFrame, base_version: Version, retained_writes: Writes
    ) -> Version:
        """Write a subfolder and return an uncommitted version adding it to ``retained_writes``."""
        new_version = replace(
            base_version, number=base_version.number + 1, schema=schema_of(df)
        )
        write = f"write={new_version.number:010d}-{uuid.uuid4().hex[:12]}"
        max_exprs = {name: f"max({name})" for name in self._id_columns}
        if self.time_column:
            max_exprs["day"] = "string(max(day))"
            day_expr = f"date({self.time_column})"
            df = df.selectExpr(
                "*", f"{day_expr} AS day", f"trunc({day_expr}, 'month') AS month"
            )
            df = df.sortWithinPartitions("month", "day")
        metrics = ObservedMetrics(df, n_rows="count(*)", **max_exprs)
        partition_column = "month" if self.time_column else None
        metrics.rows.write.parquet(f"{self.path}/{write}", partitionBy=partition_column)
        stats = metrics.result(lambda: self._scan([write], schema_of(df)))
        max_ids = {
            n: max(stats[n] or 0, base_version.highest.get(n, 0))
            for n in self._id_columns
        }
        writes = (
            retained_writes | {write: stats} if stats["n_rows"] else retained_writes
        )
        return replace(
            new_version, writes=writes, highest=base_version.highest | max_ids
        )

    def _commit(self, version: Version) -> None:
        try:
            self._versions.create_text(
                _version_file_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise FileExistsError(
                f"Another writer changed {self.path} meanwhile."
            ) from error


class Outputs:
    """A job's output tables, stored in ``folder`` or by default a new folder in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = str(folder or new_folder(spark, job_name))

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def save_all(self, **tables: DataFrame) -> DataFrame:
        """Overwrite several tables concurrently and read back the first."""
        save_tasks = [
            partial(self.table(name).replace, df) for name, df in tables.items()
        ]
        run_concurrently(self.spark, *save_tasks)
        return self.table(next(iter(tables))).read()


def _count_rows(writes: Writes) -> int:
    return sum(stats["n_rows"] for stats in writes.values())


def schema_of(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _date_literals(days: Days) -> str:
    return ", ".join(f"DATE'{day}'" for day in sorted(days))
