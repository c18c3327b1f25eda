"""Test table round trips and recovery from interrupted writes."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rackgauge.session import create_local_df
from rackgauge.sources.filesystem import FileSystem
from rackgauge.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    release_scratch,
)
from rackgauge.sources.snapshots import Snapshots
from rackgauge.sources.table import (
    MaintainedTable,
    MissingTableError,
    csv_export,
    file_names,
)
from tests.builders import at, values
from tests.compare import assert_same_rows

SCHEMA = "name string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "a table")
    return MaintainedTable(
        spark, path, SCHEMA, partition_by=("name",), free_text_key="name"
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(
        spark, [{"name": name, "n": n} for name, n in pairs], SCHEMA
    )


def test_reading_missing_table_raises(table):
    assert table.is_empty()
    with pytest.raises(MissingTableError, match="a table"):
        table.read()


def test_arbitrary_strings_round_trip_as_partition_values(table, rows):
    names = [None, " ", "007", "1e3", "a/b=c", "50%", "a+b", "..", "温度", "x" * 5000]
    names += [
        "nul\0",
        "a\n",
        "__other__",
        "__HIVE_DEFAULT_PARTITION__",
        "copy._COPYING_",
    ]
    input_df = rows(*zip(names, count()))
    table.overwrite(input_df)
    table.append(input_df)
    table.replace_files(
        file_names(table.files()), table.read_by_file(file_names(table.files()))
    )
    assert_same_rows(table.read(), input_df.union(input_df))
    for name in ("温度", "007", "50%", "__other__"):
        assert values(table.read(name), "name") == [name, name]
    assert table.read("absent").isEmpty()


def test_overwrite_retains_retired_and_unrelated_files(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    notes_file = Path(table.path, "_notes.txt")
    notes_file.write_text("not part of the table")
    table.overwrite(rows(("b", 3)))
    assert values(table.spark.read.parquet(table.path), "name", "n") == [("b", 3)]
    assert len(list(Path(table.path, "_retired").rglob("*.parquet"))) == 2
    assert notes_file.exists()


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows(("a", 1)))
    failing_df = spark.range(1).select(
        F.raise_error("lost").cast("string").alias("name"), "id"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df.toDF("name", "n"))
    assert values(table.read(), "name", "n") == [("a", 1)]


def test_retried_task_writes_rows_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    numbers_df = spark.range(30_000, numPartitions=2).select(
        F.lit("a").alias("name"), "id"
    )
    table.replace_files(
        [], numbers_df.toDF("name", "n").mapInArrow(fail_first_attempt, SCHEMA)
    )
    assert values(table.read(), "n") == list(range(30_000))


@contextmanager
def stopped_after(n_moves):
    original_move = FileSystem.move
    move_counter = count()

    def move_or_interrupt(*args):
        if next(move_counter) >= n_moves:
            raise InterruptedError
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", move_or_interrupt)
        yield


@pytest.mark.parametrize("whole_table", [True, False])
@pytest.mark.parametrize("n_moves", range(6))
def test_write_is_atomic_when_interrupted_at_any_step(
    table, rows, n_moves, whole_table
):
    old_rows = [("a", 1), ("b", 2)]
    new_rows = [("b", 3), ("c", 4)]
    table.append(rows(*old_rows))
    files = file_names(table.files())
    with stopped_after(n_moves):
        if whole_table:
            table.overwrite(rows(*new_rows))
        else:
            table.replace_files(files, rows(*new_rows))
    assert values(table.read(), "name", "n") == (new_rows if n_moves else old_rows)


@pytest.mark.parametrize("n_moves", range(11))
def test_direct_read_of_interrupted_swap_misses_at_most_one_partition(
    spark, table, rows, n_moves
):
    for n in (1, 2):
        table.append(rows(*((name, n) for name in "abc")))
    all_rows = values(table.read(), "name", "n")
    with stopped_after(n_moves):
        table.replace_files(file_names(table.files()), table.read().coalesce(1))
    visible_rows = values(spark.read.parquet(table.path), "name", "n")
    assert len(visible_rows) == len(set(visible_rows))
    assert len({name for name, _ in set(all_rows) - set(visible_rows)}) <= 1
    assert values(table.read(), "name", "n") == all_rows


def test_reader_recovery_during_concurrent_appends_loses_no_rows(table, rows):
    table.create()
    batch_df = rows(*((f"name-{n}", n) for n in range(10)))
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(lambda: [table.append(batch_df) for _ in range(5)])
        while not write_future.done():
            table.is_empty()
        write_future.result()
    assert values(table.read(), "n") == sorted([*range(10)] * 5)


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    texts = [None, "", " padded ", 'a,"b"\nc', "back\\slash", "温度"]
    records = [{"text": text, "time": at(1e-7), "amount": 1 / 3} for text in texts]
    report_df = create_local_df(
        spark, records, "text string, time timestamp, amount double"
    )
    csv_export(report_df, str(tmp_path))
    exported_table = csv_export(report_df, str(tmp_path), single_file=True)
    assert_same_rows(exported_table.read(), report_df)
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().startswith("text,time,amount\n")


def test_each_snapshot_version_is_applied_once(spark, tmp_path, rows):
    snapshots = Snapshots(spark, str(tmp_path), SCHEMA, keep=2)
    for version in (0, 1, 1, 10):
        snapshots.advance(version, rows(("a", version)).union)
    assert values(snapshots.read(), "n") == [0, 1, 10]
    assert snapshots.versions() == [1, 10]
    with pytest.raises(ValueError, match="past version 5"):
        snapshots.advance(5, rows().union)


def test_scratch_uses_shared_dir_and_cleanup_preserves_other_job_dirs(spark, rows):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    other_job_dir = shared_dir / "rackgauge" / "of-another-job"
    other_job_dir.mkdir(parents=True)
    (file,) = materialize(rows(("a", 1)).coalesce(1), "test").inputFiles()
    assert str(shared_dir) in file
    release_scratch(spark)
    assert list(other_job_dir.parent.iterdir()) == [other_job_dir]
