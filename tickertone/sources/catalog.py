"""Register stored tables in the Spark catalog and keep them in sync on every commit.

No data is copied. An external table lists a stored table's directories as partitions, and a view
filters it to the writes in the current version. A commit adds its partitions and then alters the
view, so loads, repairs and compactions become visible to SQL atomically. The session's built-in
catalog is sufficient. Applications that share a metastore also see each other's loads.
"""

from __future__ import annotations

import hashlib
from contextlib import suppress

from pyspark.sql import SparkSession

from tickertone.sources.folder import Folder
from tickertone.sources.table import Table, Version

# Tables without this marker file have never been registered, so their commits skip catalog sync.
_REGISTRATION_MARKER = "_named"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def catalog_name(folder: Folder) -> str:
    """Return the external table name for ``folder``, which is stable across applications."""
    return (
        f"default.tickertone_{hashlib.sha256(folder.uri().encode()).hexdigest()[:20]}"
    )


def register_external_table(
    spark: SparkSession, folder: Folder, schema: str, layout: str
) -> str:
    """Register a Parquet directory in the catalog if needed and return its ``catalog_name``."""
    name = catalog_name(folder)
    location = folder.whole_path()
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    definition = f"({schema}) USING parquet {layout} LOCATION '{escaped_location}'"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    return name


class NameableTable(Table):
    """A table that can be registered in the Spark catalog."""

    def offer_as(self, name: str, database: str | None = None) -> None:
        """Register the table as view ``name`` in ``database``, or as a temporary view by default.

        Tables with a time column also expose ``day`` and ``month``. Filtering on ``month`` prunes
        partitions, and filtering on ``day`` skips row groups.
        """
        folder = Folder(self.spark, self.path)
        with suppress(FileExistsError):
            folder.create_text(_REGISTRATION_MARKER, "")
        schema = f"{self.version().schema}, write string"
        partition_columns = "write"
        if self.time_column:
            schema = f"{schema}, day date, month date"
            partition_columns = "write, month"
        register_external_table(
            self.spark, folder, schema, f"PARTITIONED BY ({partition_columns})"
        )
        self.announce()
        view_clause = f"TEMPORARY VIEW {name}"
        if database:
            escaped_database = database.replace("`", "``")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{escaped_database}`")
            view_clause = f"VIEW `{escaped_database}`.{name}"
        self.spark.sql(
            f"CREATE OR REPLACE {view_clause} AS SELECT * FROM {catalog_name(folder)}_now"
        )

    def announce(self) -> None:
        """Sync the catalog to the current version if this table is registered."""
        folder = Folder(self.spark, self.path)
        sql = self.spark.sql
        if not folder.has(_REGISTRATION_MARKER) or not self.spark.catalog.tableExists(
            catalog_name(folder)
        ):
            return
        with folder.lock(_REGISTRATION_MARKER):
            table_name = catalog_name(folder)
            writes = set(self.version().writes)
            partition_rows = sql(f"SHOW PARTITIONS {table_name}").collect()
            registered = {row.partition.partition("/")[0] for row in partition_rows}
            if new_specs := [
                spec
                for write in writes - registered
                for spec in self._partitions(write)
            ]:
                sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(new_specs)}")
            predicate = (
                f"write IN ({', '.join(map(_partition_literal, sorted(writes)))})"
                if writes
                else "false"
            )
            query = f"SELECT * EXCEPT (write) FROM {table_name} WHERE {predicate}"
            command = (
                "ALTER"
                if self.spark.catalog.tableExists(f"{table_name}_now")
                else "CREATE"
            )
            sql(f"{command} VIEW {table_name}_now AS {query}")

    def _commit(self, version: Version) -> None:
        super()._commit(version)
        self.announce()

    def _partitions(self, write: str) -> list[str]:
        if not self.time_column:
            return [f"PARTITION (write = {_partition_literal(write)})"]
        months = Folder(self.spark, f"{self.path}/{write}").names("month=*")
        return [
            f"PARTITION (write = {_partition_literal(write)}, month = {_partition_literal(month)})"
            for month in months
        ]


def _partition_literal(subfolder: str) -> str:
    """Return the partition value of a directory like ``month=2024-04-01`` as a SQL literal."""
    value = subfolder.partition("=")[2]
    return "NULL" if value == _NULL_PARTITION else f"'{value}'"
