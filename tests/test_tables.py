"""Tests for atomic writes to stored tables and exports."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, configured, on, get_physical_plan, collect_rows
from tickertone.sources.exports import Export, publish
from tickertone.sources.folded import AggregateTable, sum_by
from tickertone.sources.folder import Folder
from tickertone.sources.table import Batch, Table
from tickertone.sources.warehouse import Warehouse


def make_daily_df(spark, *rows):
    values = ", ".join(f"(DATE'2024-{day}', {n}L)" for day, n in rows)
    return spark.sql(f"VALUES {values} AS daily(date, n)")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, id_columns=["id"])
    assert table.append(spark.range(3)) == 3
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('x')) id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    table.append(spark.range(3, 4))
    assert_rows(table.read(), [(0,), (1,), (2,), (3,)])
    assert table.highest("id") == 3


def test_replace_keeps_existing_snapshots_readable(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 5"))
    assert not collect_rows(table.read())
    assert_rows(snapshot_df, [(0,), (1,)])
    replaced_folder, _empty_write = table.unused_folders()
    assert all(Path(replaced_folder).name in file for file in snapshot_df.inputFiles())


def test_batch_append_stays_idempotent_after_compaction(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert [table.append(spark.range(1), Batch("a*/", n)) for n in (0, 1, 0)] == [
        1,
        1,
        0,
    ]
    table.compact()
    assert Table(spark, tmp_path).append(spark.range(1), Batch("a*/", 1)) == 0
    with pytest.raises(ValueError, match="is fed by"):
        table.append(spark.range(1), Batch("another", 0))
    assert_rows(table.read(), [(0,), (0,)])
    assert len(table.version().writes) == 1


def test_compaction_skips_large_old_write(spark, tmp_path):
    table = Table(spark, tmp_path)
    for start, end in [(0, 10), (10, 12), (12, 13), (13, 15)]:
        table.append(spark.range(start, end))
    large_folder = table.folders()[0]
    table.compact()
    assert table.folders()[0] == large_folder
    assert [stats["n_rows"] for stats in table.version().writes.values()] == [10, 5]
    assert_rows(table.read(), spark.range(15))


def test_commit_fails_after_concurrent_write(spark, tmp_path):
    table = Table(spark, tmp_path)
    for _ in range(2):
        table.append(spark.range(1))

    def inject_concurrent_write(df):
        Table(spark, tmp_path).append(spark.range(7, 8))
        return df

    with pytest.raises(FileExistsError):
        table.compact(fold=inject_concurrent_write)
    assert_rows(table.read(), [(0,), (0,), (7,)])


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    barrier = threading.Barrier(4)
    original_commit = Table._commit

    def commit_after_barrier(table, version):
        barrier.wait(120)
        original_commit(table, version)

    monkeypatch.setattr(Table, "_commit", commit_after_barrier)
    with ThreadPoolExecutor(4) as pool:
        dfs = [spark.range(n, n + 1) for n in range(4)]
        futures = [pool.submit(Table(spark, tmp_path).append, df) for df in dfs]
    assert (
        sum(isinstance(future.exception(), FileExistsError) for future in futures) == 3
    )
    committed_rows = [
        (n,) for n, future in enumerate(futures) if not future.exception()
    ]
    assert collect_rows(Table(spark, tmp_path).read()) == committed_rows


def test_latest_version_lookup_needs_few_existence_checks(spark, tmp_path, monkeypatch):
    (tmp_path / "_versions").mkdir()
    for number in range(1, 3001):
        (tmp_path / f"_versions/{number:010d}.json").write_text(
            f'{{"number": {number}}}'
        )
    probes, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: probes.append(name) or original_has(self, name),
    )
    monkeypatch.delattr(Folder, "names")
    table = Table(spark, tmp_path)
    assert table.version().number == 3000 and len(probes) < 50
    probes.clear()
    assert table.version().number == 3000 and len(probes) == 1


def test_missing_table_and_schema_mismatch_raise(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create("id string")
    with pytest.raises(ValueError):
        table.append(spark.range(1))


def test_date_filter_prunes_partitions_and_row_groups(spark, tmp_path):
    table = Table(spark, tmp_path, time_column="date")
    table.append(make_daily_df(spark, ("01-31", 1), ("02-01", 2), ("02-02", 3)))
    one_day_df = table.read([on("02-01")])
    assert collect_rows(one_day_df) == [(on("02-01"), 2)]
    assert "EqualTo(day,2024-02-01)" in get_physical_plan(one_day_df)
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(one_day_df)
    assert table.read(since=on("02-01")).count() == 2
    assert table.read([]).count() == 0


def test_multi_partition_import_writes_one_file_per_month(spark, tmp_path):
    posts_df = spark.range(0, 120, numPartitions=20).selectExpr(
        "id AS tweet_id",
        "1L AS company_id",
        "'text' AS content",
        "make_timestamp_ntz(2024, nullif(int(id % 4), 0), 1, 0, 0, 0) AS post_time",
    )
    warehouse = Warehouse(spark, tmp_path).create({"tweet_headline": posts_df})
    assert len(list(tmp_path.glob("tweet_headline/*/month=*/*.parquet"))) == 4
    assert_rows(warehouse.posts.read().select(*posts_df.columns), posts_df)


def test_reads_skip_writes_with_max_below_lower_bound(spark, tmp_path):
    table = Table(spark, tmp_path, time_column="date", id_columns=["n"])
    table.append(make_daily_df(spark, ("02-01", 1), ("02-02", 2)))
    table.append(make_daily_df(spark, ("01-05", 3), ("02-03", 4)))
    latest_folder = Path(table.folders()[1]).name
    last_day = on("02-03")
    for df in (
        table.read([last_day]),
        table.read(since=last_day),
        table.read_above("n", 3),
    ):
        assert all(latest_folder in file for file in df.inputFiles())
        assert collect_rows(df) == [(last_day, 4)]
    assert (
        table.read([on("02-02"), last_day]).count()
        == table.read_above("n", 2).count()
        == 2
    )


def test_totals_accumulate_and_only_updated_keys_are_written(spark, tmp_path):
    schema = "date date, n bigint"
    totals = AggregateTable(
        spark, tmp_path, schema, sum_by(["date"]), tolerated_writes=2
    )
    totals.add(make_daily_df(spark, ("01-01", 1), ("02-01", 2)), Batch("loads", 0))
    for _ in range(2):
        totals.add(make_daily_df(spark, ("01-01", 10)), Batch("loads", 1))
    assert totals.parts.read().count() == 3
    totals.add(make_daily_df(spark, ("01-01", 100), ("03-01", 3)), Batch("loads", 2))
    assert totals.parts.read().count() == 3
    assert_rows(totals.read(), [(on("01-01"), 111), (on("02-01"), 2), (on("03-01"), 3)])


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        '"',
        '""',
        " a ",
        "a,b",
        "a\r\nb\rc\n",
        "\\",
        '\\"',
        "#x",
        "\\N",
        "é🔥\0",
    ]
    export = Export(spark, tmp_path / "texts", "csv")
    export.replace(spark.range(3))
    export.replace(spark.createDataFrame(list(enumerate(texts)), "n int, text string"))
    assert_rows(export.read(), list(enumerate(texts)))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_external_reader_sees_only_latest_export(spark, tmp_path, file_format):
    export = Export(spark, tmp_path / "out", file_format)
    export.replace(spark.range(5))
    export.replace(export.read().filter("id > 2"))
    assert_rows(
        spark.read.load(export.path, file_format, "id bigint", header=True),
        [(3,), (4,)],
    )
    assert len(export.unused_folders()) == 1


@pytest.mark.parametrize("failing", [["staged"], ["staged", "replaced"]])
def test_export_interrupted_between_renames_keeps_previous_rows(
    spark, tmp_path, monkeypatch, failing
):
    export = Export(spark, tmp_path / "out")
    original_rename = Folder.rename
    export.replace(spark.range(1))

    def rename_or_fail(folder, name, new_name):
        if any(part in name for part in failing):
            raise OSError("Staged stop")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="Staged"):
        patch.setattr(Folder, "rename", rename_or_fail)
        export.replace(spark.range(2))
    assert collect_rows(export.read()) == [(0,)]
    export.replace(spark.range(7, 8))
    assert collect_rows(spark.read.parquet(export.path)) == [(7,)]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Export(spark, tmp_path).replace(spark.range(1))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_predictions_are_replaced_atomically_and_sorted_by_date_desc(spark, tmp_path):
    def make_predictions(n_rows, predicted_expr="1D"):
        date_expr = "date_add(DATE'2024-01-01', int(id * 7 % 50)) AS date"
        return spark.range(n_rows).selectExpr(
            "'A' stock", date_expr, "1D actual", f"{predicted_expr} predicted"
        )

    target = Export(spark, tmp_path / "new/target")
    publish(make_predictions(3), target)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publish(make_predictions(50), target)
    with pytest.raises(PySparkException):
        publish(make_predictions(9, "1D / (id - 5)"), target)

    files = sorted(Path(target.path).glob("*.parquet"))
    dates = [
        day for file in files for day in pq.ParquetFile(file).read()["date"].to_pylist()
    ]
    assert len(files) > 1 and len(dates) == 50
    assert dates == sorted(dates, reverse=True)
