"""Table commits are atomic and idempotent, and never delete files that the current run did not create."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from ringmeter.functions.clock import HOUR
from ringmeter.jobs import daily
from ringmeter.schemas import GLOBAL_METRICS
from ringmeter.sources.files import FileSystem
from ringmeter.sources.table import (
    REPLACED_FOLDER,
    ConcurrentWriteError,
    TimePartitioning,
    TransactionId,
    Table,
)
from tests.compare import collect_tuples
from tests.rows import at, call, make_df, make_metric, write_file

BY_HOUR = TimePartitioning("calculated_at", HOUR)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        spark, str(tmp_path / "table"), GLOBAL_METRICS, BY_HOUR, tracked="calculated_at"
    )


def make_metrics_at_minutes(*minutes):
    return [
        make_metric(minute, "calls_count", 1, calculated_at=at(minute))
        for minute in minutes
    ]


@pytest.fixture
def rows(spark):
    return lambda *minutes: make_df(
        spark, "global_metrics", make_metrics_at_minutes(*minutes)
    )


def ids(df):
    return [row_id for (row_id,) in collect_tuples(df, "id")]


def read_ids_with_arrow(folder):
    return sorted(ds.dataset(folder).to_table()["id"].to_pylist())


def test_missing_table_reads_as_empty_and_create_is_idempotent(open_table, rows):
    table = open_table()
    assert (
        not table.exists()
        and table.read().schema == GLOBAL_METRICS
        and ids(table.read()) == []
    )
    table.create(rows(1))
    open_table().create(rows(2))
    assert ids(open_table().read()) == [1]


def test_transaction_is_applied_once_per_writer(open_table, rows):
    assert ids(open_table().append(rows(2), TransactionId("a", 0))) == [2]
    assert ids(open_table().append(rows(2), TransactionId("a", 0))) == []
    open_table().append(rows(1), TransactionId("b", 0))
    open_table().replace_all(rows(3), TransactionId("a", 0))
    assert ids(open_table().read()) == [1, 2]
    assert open_table().latest() == at(2)


def test_failed_write_leaves_table_unchanged(open_table, rows):
    open_table().append(rows(1))
    failing_df = (
        rows(2, 3)
        .repartition(2)
        .withColumn("name", expr("if(id = 3, raise_error('lost'), name)"))
    )
    with pytest.raises(PySparkException, match="lost"):
        open_table().replace_all(failing_df)
    assert ids(open_table().read()) == read_ids_with_arrow(open_table().path) == [1]


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(open_table, rows):
    open_table().append(rows(1))
    stale_table = open_table()
    open_table().append(rows(2))
    assert ids(stale_table.read()) == [1]
    with pytest.raises(ConcurrentWriteError):
        stale_table.append(rows(3))
    assert ids(stale_table.refresh().read()) == [1, 2]


def test_stale_read_after_overwrite_raises_instead_of_returning_partial_data(
    open_table, rows
):
    open_table().append(rows(1, 61))
    stale_table = open_table()
    open_table().replace_periods({BY_HOUR.period_at(at(0))}, rows(2))
    with pytest.raises(ConcurrentWriteError):
        stale_table.read()


def test_concurrent_commits_reject_one_writer_without_data_loss(
    open_table, rows, monkeypatch
):
    original_exists = FileSystem.exists
    barrier = Barrier(2)

    def exists_then_wait(fs, path):
        path_exists = original_exists(fs, path)
        if Path(path).name.startswith("change="):
            barrier.wait(60)
        return path_exists

    def try_append(minute):
        try:
            open_table().append(rows(minute))
            return minute
        except ConcurrentWriteError:
            return None

    monkeypatch.setattr(FileSystem, "exists", exists_then_wait)
    with ThreadPoolExecutor(2) as pool:
        committed_ids = [
            row_id
            for pair in ((1, 2), (3, 4), (5, 6))
            for row_id in pool.map(try_append, pair)
            if row_id
        ]
    assert len(committed_ids) == 3
    assert (
        ids(open_table().read())
        == read_ids_with_arrow(open_table().path)
        == committed_ids
    )


def test_partitions_are_read_and_overwritten_independently(spark, open_table, rows):
    table = open_table()
    table.append(rows(0, 59, 60, 120))
    first_partition = BY_HOUR.period_at(at(0))
    second_partition = BY_HOUR.period_at(at(60))
    untouched_files = table.read({first_partition}).inputFiles()
    table.replace_periods({second_partition}, rows(61))
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [0, 59, 61, 120]
    assert table.read({first_partition}).inputFiles() == untouched_files
    assert ids(table.read_since(at(62))) == [120]
    assert not set(table.read_since(at(62)).inputFiles()) & set(untouched_files)


def test_delete_before_removes_files_and_keeps_row_at_cutoff(open_table, rows):
    open_table().append(rows(0, 69, 70, 71, 130))
    for _ in range(2):
        open_table().delete_before(at(70))
    parquet_files = [str(path) for path in Path(open_table().path).rglob("*.parquet")]
    assert (
        ids(open_table().read()) == read_ids_with_arrow(parquet_files) == [70, 71, 130]
    )


def test_next_writer_completes_interrupted_overwrite(open_table, rows, monkeypatch):
    open_table().append(rows(1, 61))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_take_out", lambda table, folders: None)
        open_table().replace_periods({BY_HOUR.period_at(at(0))}, rows(2))
    assert ids(open_table().read()) == ids(open_table().read_since(at(0))) == [2, 61]
    assert ids(open_table().read_after(0)) == [2, 61]
    open_table().append(rows(3))
    assert read_ids_with_arrow(open_table().path) == [2, 3, 61]


def test_external_files_are_read_in_place_and_never_modified(
    open_table, rows, tmp_path
):
    source_path = tmp_path / "given.parquet"
    write_file(source_path, "global_metrics", make_metrics_at_minutes(0, 60))
    original_bytes = source_path.read_bytes()
    table = open_table()
    table.adopt(str(source_path))
    assert ids(table.read({BY_HOUR.period_at(at(60))})) == [
        60
    ] and table.latest() == at(60)
    assert ids(table.append(rows(1))) == [1]
    table.replace_periods({BY_HOUR.period_at(at(60))}, rows(61))
    assert ids(table.read()) == [0, 1, 61]
    assert source_path.read_bytes() == original_bytes


def test_files_from_previous_run_are_archived_not_deleted(
    open_table, rows, monkeypatch
):
    open_table().append(rows(1))
    monkeypatch.setattr("ringmeter.sources.table._published_here", set())
    table = open_table()
    table.replace_all(rows(2))
    table.replace_all(rows(3))
    assert read_ids_with_arrow(table.path) == [3]
    assert read_ids_with_arrow(f"{table.path}/{REPLACED_FOLDER}") == [1]


def test_compaction_merges_files_for_past_days(spark, store):
    for call_id in "abc":
        store.table("calls").append(
            make_df(
                spark, "calls", [call(call_id), call(call_id * 2, ended_at=at(1440))]
            )
        )
    daily.compact(store, before=at(1440))
    assert store.table("calls").read().count() == 6
    assert len(store.table("calls").read().inputFiles()) == 1 + 3


def test_read_is_retried_after_concurrent_overwrite(store, rows):
    store.table("global_metrics").append(rows(1))
    pending_overwrites = [rows(2)]

    def overwrite_then_read(metrics_df):
        if pending_overwrites:
            store.table("global_metrics").replace_all(pending_overwrites.pop())
        return ids(metrics_df)

    assert store.reading(["global_metrics"], overwrite_then_read) == [2]
