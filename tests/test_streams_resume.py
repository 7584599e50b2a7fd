"""Each streaming job matches its reference SQL, regardless of batch boundaries and failure points.

The input arrives in three batches, with a restart after each. During the second batch, a failure is
injected after every commit, so the job has to recover from each point between its table writes.
"""

import random
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from ringmeter.functions.clock import EPOCH
from ringmeter.queries.workspace import Workspace
from ringmeter.schemas import INPUT_TABLES, METRIC_RUNS
from ringmeter.sources.readers import stream_files
from ringmeter.sources.table import Table
from ringmeter.streaming import (
    alerts,
    history,
    intake,
    live,
    schedule,
    sessions,
    windows,
)
from tests.compare import assert_matches_sql
from tests.rows import write_file


class StreamingJob(NamedTuple):
    """A streaming job's input table, required sort columns (if any), start function and result reader."""

    table: str
    order: tuple[str, ...]
    start: Callable
    result: Callable


def make_stream_starter(start_query):
    return lambda stream_df, workspace: start_query(
        stream_df, workspace.output, workspace.checkpoint
    )


def stored(open_table, schema=None):
    return (
        lambda spark, workspace: open_table(spark, workspace.output)
        .read()
        .select(schema.names if schema else "*")
    )


JOBS = {
    "history_ingest_stream": StreamingJob(
        "topic_messages",
        ("arrived_at", "message_id"),
        lambda stream_df, workspace: history.start_ingest(
            stream_df,
            workspace.store("calls", "agents", "queues"),
            workspace.checkpoint,
        ),
        lambda spark, workspace: workspace.store()
        .table("calls")
        .read()
        .exceptAll(workspace.inputs.read("calls")),
    ),
    "analyser_schedule": StreamingJob(
        "calls",
        ("created_at",),
        lambda stream_df, workspace: schedule.start_schedule(
            stream_df, workspace.store(), workspace.checkpoint
        ),
        lambda spark, workspace: workspace.store()
        .table("global_metrics")
        .read()
        .select(METRIC_RUNS.names),
    ),
    "live_snapshot_stream": StreamingJob(
        "topic_messages",
        (),
        make_stream_starter(live.start_snapshot),
        lambda spark, workspace: live.read_snapshot(spark, workspace.output, now=EPOCH),
    ),
    "last_minute_of_snapshots": StreamingJob(
        "topic_messages",
        ("arrived_at", "message_id"),
        make_stream_starter(live.start_feed),
        lambda spark, workspace: live.read_history(spark, workspace.output).drop(
            "body"
        ),
    ),
    "stream_agent_state": StreamingJob(
        "call_events",
        (),
        make_stream_starter(live.start_agent_states),
        stored(live.agent_states_table, live.AGENT_STATES),
    ),
    "stream_intake_counters": StreamingJob(
        "intake_requests",
        (),
        make_stream_starter(intake.start_counters),
        lambda spark, workspace: intake.read_counters(spark, workspace.output),
    ),
    "stream_queue_windows": StreamingJob(
        "calls",
        (),
        make_stream_starter(windows.start_queue_windows),
        stored(windows.queue_windows_table, windows.QUEUE_WINDOWS),
    ),
    "stream_agent_leaderboard": StreamingJob(
        "calls",
        (),
        lambda stream_df, workspace: windows.start_leaderboards(
            stream_df,
            workspace.inputs.read("agents"),
            workspace.output,
            workspace.checkpoint,
        ),
        stored(windows.leaderboards_table),
    ),
    "stream_closed_intervals": StreamingJob(
        "call_events",
        ("arrived_at", "event_id"),
        lambda stream_df, workspace: windows.start_closed_intervals(
            stream_df,
            workspace.inputs.read("agents"),
            workspace.inputs.read("queues"),
            workspace.output,
            workspace.checkpoint,
        ),
        stored(windows.closed_intervals_table),
    ),
    "stream_band_alerts": StreamingJob(
        "call_events",
        ("arrived_at",),
        make_stream_starter(alerts.start_band_alerts),
        stored(alerts.band_alerts_table),
    ),
    "stream_overdue_callbacks": StreamingJob(
        "call_events",
        ("arrived_at",),
        make_stream_starter(alerts.start_overdue_callbacks),
        stored(alerts.overdue_callbacks_table),
    ),
    "stream_caller_sessions": StreamingJob(
        "calls",
        (),
        make_stream_starter(sessions.start_caller_sessions),
        lambda spark, workspace: sessions.read_sessions(spark, workspace.output),
    ),
}


def split_into_three_batches(rows, sort_columns):
    """Shuffle the rows, sort by ``sort_columns`` and split into three batches between rows with tied timestamps."""
    rows = random.Random(0).sample(rows, len(rows))
    rows.sort(
        key=lambda row: [
            (row[column] is not None, row[column]) for column in sort_columns
        ]
    )
    ties = [
        i
        for i in range(1, len(rows))
        if not sort_columns or rows[i - 1][sort_columns[0]] == rows[i][sort_columns[0]]
    ]
    first_split = ties[len(ties) // 4]
    second_split = ties[len(ties) * 7 // 8]
    return rows[:first_split], rows[first_split:second_split], rows[second_split:]


def fail_after_each_commit(patch, should_fail=lambda table: True):
    original_publish = Table._publish

    def publish_then_fail(table, rows, replaced=(), step=None, notes=None):
        is_new_transaction = step and not table.has_applied(step)
        original_publish(table, rows, replaced, step, notes)
        if is_new_transaction and should_fail(table):
            raise RuntimeError("stopped on purpose")

    patch.setattr(Table, "_publish", publish_then_fail)


def count_failures_until_done(run_stream):
    for failure_count in range(20):
        try:
            run_stream()
            return failure_count
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
    raise AssertionError("the stream makes no progress")


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_after_restarts_and_failures(
    spark, awkward_tables, awkward_dir, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    workspace = Workspace(spark, awkward_dir)
    first_batch, second_batch, third_batch = split_into_three_batches(
        awkward_tables[job.table], job.order
    )

    def run_stream():
        job.start(
            stream_files(spark, str(tmp_path), INPUT_TABLES[job.table]), workspace
        ).awaitTermination()

    write_file(tmp_path / "1.parquet", job.table, first_batch)
    run_stream()
    write_file(tmp_path / "2.parquet", job.table, second_batch)
    with monkeypatch.context() as patch:
        fail_after_each_commit(patch)
        assert count_failures_until_done(run_stream) > 0
    write_file(tmp_path / "3.parquet", job.table, third_batch)
    run_stream()

    assert_matches_sql(job.result(spark, workspace), name, awkward_dir)
