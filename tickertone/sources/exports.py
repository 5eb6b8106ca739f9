"""Export results to downstream consumers as plain directories of Parquet or CSV files."""

from __future__ import annotations

import time
import uuid
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tickertone.runtime import settled
from tickertone.sources.folder import Folder
from tickertone.sources.table import VERSIONS, schema_of

PREDICTION_COLUMNS = ("date", "actual", "predicted", "stock")

_SCHEMA_FILE = "_schema"
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Export:
    """An output directory containing only the latest export, readable by external tools.

    New data is staged under the sibling directory ``.<name>.history`` and swapped in by renaming.
    Previous exports remain there until manually deleted. CSV exports include headers and round-trip
    strings losslessly: null is written as an empty field and an empty string as a pair of quotes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: Literal["parquet", "csv"] = "parquet",
    ):
        self._spark = spark
        self._format = file_format
        self._options = _LOSSLESS_CSV_OPTIONS if file_format == "csv" else {}
        self._parent, self._name = Folder(spark, path).split()
        self._history = f".{self._name}.history"
        self.path = str(path)

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        """Read the export using the schema it was written with."""
        if (current_dir := self._current()) is None:
            raise FileNotFoundError(f"There is no export at {self.path}.")
        schema = self._parent.read_text(f"{current_dir}/{_SCHEMA_FILE}")
        # The CSV reader only distinguishes nulls from empty strings when nullValue is non-empty.
        options = self._options | {"multiLine": "true", "nullValue": uuid.uuid4().hex}
        path = f"{self._parent.path}/{current_dir}"
        return self._spark.read.load(path, self._format, schema, **options)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the export with ``df``, preserving the previous export on failure.

        Raises ``FileExistsError`` if the directory is non-empty and this library did not write it.
        """
        parent, name = self._parent, self._name
        is_managed = any(
            parent.has(f"{name}/{marker}") for marker in (_SCHEMA_FILE, VERSIONS)
        )
        if not is_managed and not Folder(self._spark, self.path).is_unused():
            raise FileExistsError(
                f"{self.path} holds something other than an earlier export."
            )
        write_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{self._history}/staged-{write_id}"
        backup_dir = f"{self._history}/replaced-{write_id}"
        df.write.save(f"{parent.path}/{staging_dir}", self._format, **self._options)
        parent.create_text(f"{staging_dir}/{_SCHEMA_FILE}", schema_of(df))
        with parent.lock(name):
            if parent.has(name):
                parent.rename(name, backup_dir)
            try:
                parent.rename(staging_dir, name)
            finally:
                if parent.has(backup_dir) and not parent.has(name):
                    parent.rename(backup_dir, name)

    def unused_folders(self) -> list[str]:
        """Return the paths of previous and failed exports that can be deleted."""
        history = Folder(self._spark, f"{self._parent.path}/{self._history}")
        names = history.names("*") if self._parent.has(self._name) else []
        return [f"{history.path}/{name}" for name in names]

    def _current(self) -> str | None:
        """Return the export directory, or the latest backup if a job was killed between renames."""
        if self._parent.has(f"{self._name}/{_SCHEMA_FILE}"):
            return self._name
        history = Folder(self._spark, f"{self._parent.path}/{self._history}")
        for name in history.names("replaced-*")[-1:]:
            if history.has(name.replace("replaced", "staged")):
                return f"{self._history}/{name}"
        return None


def publish(predictions: DataFrame, target: Export) -> DataFrame:
    """Overwrite ``target`` with the predictions, sorted newest first, and read them back.

    The target is created if it does not exist. On failure, readers still see the previous export.
    """
    sort_order = [desc("date"), "stock"]
    # Materialize first: sorting samples its input for range bounds, which would train models twice.
    with settled(predictions.select(*PREDICTION_COLUMNS)) as (materialized_df, _):
        target.replace(materialized_df.orderBy(*sort_order))
    return target.read().orderBy(*sort_order)
