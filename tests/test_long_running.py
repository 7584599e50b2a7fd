"""Tests that recurring jobs lose no data and that I/O for a small batch stays bounded as history grows."""

import os
import time
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from ringmeter.jobs import analyser, daily, history, roster
from ringmeter.operators.hot_keys import HOT_KEY_THRESHOLD_CONF
from ringmeter.plans import admission, journeys, live_replay
from ringmeter.queries.workspace import Workspace
from ringmeter.schemas import CALLS, INPUT_TABLES
from ringmeter.sources.call_ids import CallIdIndex
from ringmeter.sources.inputs import Inputs
from ringmeter.sources.readers import stream_files
from ringmeter.sources.table import TransactionId, Table
from ringmeter.streaming import live, schedule, sessions, windows
from ringmeter.streaming.history import ingest_messages
from tests.compare import assert_matches_sql, collect_tuples
from tests.rows import (
    make_agent,
    at,
    call,
    make_event,
    make_feed_row,
    make_df,
    make_metric,
    make_payload,
    write_file,
)
from tests.test_streams_resume import JOBS

DAY = 24 * 60


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes rows to a new input file and returns a stream over the input directory."""

    def add_input_file(table, rows, age_in_days=0):
        path = tmp_path / "in" / f"{time.monotonic_ns()}.parquet"
        write_file(path, table, rows)
        os.utime(path, (time.time(), time.time() - age_in_days * 86400))
        return stream_files(spark, str(path.parent), INPUT_TABLES[table])

    return add_input_file


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "out"), str(tmp_path / "checkpoint")


@pytest.fixture
def opened_files(monkeypatch):
    """Return a context manager that records the input files of table scans under a directory."""

    @contextmanager
    def track_scans(folder):
        scanned_files, original_scan = set(), Table._scan

        def record_scan(table, folders):
            df = original_scan(table, folders)
            scanned_files.update(path for path in df.inputFiles() if folder in path)
            return df

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_scan", record_scan)
            yield scanned_files

    return track_scans


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def make_message(message_id, arrived_at, payload):
    return {"message_id": message_id, "arrived_at": arrived_at, "payload": payload}


def count_scanned_rows(df):
    """Execute the DataFrame and count the rows its file scans emit before filtering. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def test_every_backlogged_run_is_appended_before_retention_cleanup(
    store, feed, places, monkeypatch
):
    appended_run_times = []
    original_delete_before = Table.delete_before

    def record_then_delete(table, cutoff):
        appended_run_times.extend(
            ts
            for (ts,) in collect_tuples(table.read().select("calculated_at").distinct())
        )
        original_delete_before(table, cutoff)

    monkeypatch.setattr(Table, "delete_before", record_then_delete)
    calls = feed("calls", [call("a"), call("b", ended_at=at(180), created_at=at(180))])
    schedule.start_schedule(calls, store, places[1]).awaitTermination()
    assert appended_run_times == [at(minute) for minute in range(0, 181, 2)]
    assert (
        store.table("global_metrics").read().select("calculated_at").distinct().count()
        == 31
    )


def test_stream_reads_files_with_old_modification_times(spark, feed, places):
    for call_id, age_in_days in (("a", 0), ("b", 8), ("c", 4000)):
        windows.start_queue_windows(
            feed("calls", [call(call_id)], age_in_days), *places
        ).awaitTermination()
    assert set(
        collect_tuples(
            windows.queue_windows_table(spark, places[0]).read(), "calls_count"
        )
    ) == {(3,)}


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.order and "history" not in name]
)
def test_stream_with_final_results_rejects_out_of_order_batches(
    spark, awkward_tables, awkward_dir, feed, name
):
    job = JOBS[name]
    workspace = Workspace(spark, awkward_dir)
    later, earlier = (
        [awkward_tables[job.table][0] | {job.order[0]: at(micros=n)}] for n in (1, 0)
    )
    job.start(feed(job.table, later), workspace).awaitTermination()
    with pytest.raises(StreamingQueryException, match="goes back from"):
        job.start(feed(job.table, earlier), workspace).awaitTermination()


def test_duplicate_with_earlier_arrival_time_is_stored_separately(spark, store):
    batches = [
        [make_message(1, at(5), make_payload("a"))],
        [
            make_message(2, at(), make_payload("a")),
            make_message(3, at(), make_payload("b")),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        ingest_messages(
            make_df(spark, "topic_messages", batch), store, TransactionId("w", batch_id)
        )
    assert collect_tuples(store.table("calls").read(), "call_id", "created_at") == [
        ("a", at(5)),
        ("b", at()),
    ]
    assert collect_tuples(store.table("overtaken_events").read(), "event_id") == [(2,)]


def test_call_id_lookup_for_small_batch_avoids_full_scan(spark, store, monkeypatch):
    monkeypatch.setattr("ringmeter.sources.call_ids.UNSORTED_BYTES", 100_000)
    monkeypatch.setattr("ringmeter.sources.call_ids.UNSORTED_CHANGES", 1)
    monkeypatch.setattr("ringmeter.sources.call_ids.BUCKET_BYTES", 300_000)
    old_call = call("", ended_at=at(-200 * DAY), created_at=at(-200 * DAY))
    id_column = explode(sequence(lit(1), lit(200_000)))
    store.table("calls").append(
        make_df(spark, "calls", [old_call]).withColumn("call_id", id_column).to(CALLS)
    )

    stored_counts = []
    for batch_id, call_ids in enumerate(
        [["77", "a"], ["b"], ["a", "c", "199999"], ["b", "c", "d"]]
    ):
        batch_df = make_df(
            spark,
            "topic_messages",
            [
                make_message(n, at(batch_id), make_payload(call_id))
                for n, call_id in enumerate(call_ids)
            ],
        )
        stored_counts.append(
            ingest_messages(batch_df, store, TransactionId("w", batch_id)).stored
        )
    assert stored_counts == [1, 1, 1, 1]

    lookup_ids = ["a", "d", "new", *map(str, range(100, 112))]
    candidates_df = CallIdIndex(store.table("calls")).around(
        make_df(spark, "calls", map(call, lookup_ids)), len(lookup_ids)
    )
    assert {call_id for (call_id,) in collect_tuples(candidates_df)} & {
        *lookup_ids
    } == {*lookup_ids} - {"new"}
    # At most one page of 1,000 IDs per lookup, plus the four newest calls.
    assert count_scanned_rows(candidates_df) <= 1_000 * len(lookup_ids) + 4


def test_missing_agent_ids_do_not_cause_partition_skew(spark, store, configured):
    events = make_df(
        spark,
        "call_events",
        [make_event(n, agent_id=[None, ""][n % 2]) for n in range(400)],
    )
    dimensions = store.table("agents").read(), store.table("queues").read()
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        validated_df = admission.validate_events(events, *dimensions)
        partition_sizes = collect_tuples(
            validated_df.groupBy(spark_partition_id(), "is_valid").count(),
            "is_valid",
            "count",
        )
    assert len(partition_sizes) == 4 and all(
        is_valid and count < 150 for is_valid, count in partition_sizes
    )


def test_analyser_without_explicit_run_time_scans_only_latest_day(
    spark, store, opened_files
):
    calls = [
        call(str(day), ended_at=at(-day * DAY), created_at=at(-day * DAY))
        for day in range(12)
    ]
    store.table("calls").append(make_df(spark, "calls", calls))
    store.table("global_metrics").append(
        make_df(spark, "global_metrics", [make_metric(1, "other", 1, time_window="1h")])
    )
    with opened_files(store.table("calls").path) as scanned_files:
        assert set(
            collect_tuples(analyser.run_once(store), "calculated_at", "time_window")
        ) == {(at(), "2m"), (at(), "10m")}
    assert len(scanned_files) == 1
    assert store.table("global_metrics").read().filter("name = 'other'").count() == 1


def test_daily_totals_include_calls_backfilled_by_quarantine_replay(
    spark, store, places
):
    def merge_totals():
        totals_table = daily.merge_daily_totals(store.table("calls").read(), places[0])
        return collect_tuples(
            totals_table.read(),
            "calls_count",
            "wait_seconds",
            "increments",
            "last_created_at",
        )

    events = [
        make_event(1),
        make_event(2, agent_id="bea"),
        make_event(3, arrived_at=at(DAY)),
    ]
    history.bulk_load(store, make_df(spark, "call_events", events))
    assert merge_totals() == [(2, 20, 2, at(DAY))]
    roster.upsert_agents(
        store, make_df(spark, "agent_feed", [make_feed_row(1, make_agent("bea"))])
    )
    history.replay_quarantine(store)
    assert merge_totals() == merge_totals() == [(3, 30, 2, at(DAY))]


def test_incremental_roster_loads_produce_same_history_as_single_load(
    spark, store, places
):
    queue_ids = ["sales", "help", "help", "sales"]
    rows = [
        make_feed_row(n, make_agent(agent_id, primary_queue=queue_id))
        for agent_id in ("ann", "bea")
        for n, queue_id in enumerate(queue_ids)
    ]
    for batch in (rows[::2], rows[1::2], rows[::2]):
        history_table = roster.write_roster_history(
            store.table("agents").read(), make_df(spark, "agent_feed", batch), places[0]
        )
        roster.upsert_agents(store, make_df(spark, "agent_feed", batch))
    assert collect_tuples(
        history_table.read(),
        "agent_id",
        "version",
        "primary_queue",
        "valid_from",
        "valid_to",
    ) == [
        (agent_id, *version)
        for agent_id, start in (("ann", None), ("bea", at(0)))
        for version in (
            (1, "sales", start, at(1)),
            (2, "help", at(1), at(3)),
            (3, "sales", at(3), None),
        )
    ]


def test_late_call_scans_only_adjacent_sessions(spark, feed, places, opened_files):
    calls = [
        call(f"{day} {minute}", ended_at=at(day * DAY + minute))
        for day in range(12)
        for minute in (0, 40)
    ]
    sessions.start_caller_sessions(feed("calls", calls), *places).awaitTermination()
    files_before = list_parquet_files(places[0])
    with opened_files(places[0]) as scanned_files:
        sessions.start_caller_sessions(
            feed("calls", [call("late", ended_at=at(DAY + 20))]), *places
        ).awaitTermination()
    assert (
        len(scanned_files) == 2
        and len(list_parquet_files(places[0]) ^ files_before) == 2
    )
    merged_sessions = spark.read.parquet(places[0]).filter("calls_count > 1")
    assert collect_tuples(merged_sessions, "first_ended_at", "calls_count") == [
        (at(DAY), 3)
    ]


def test_multi_day_session_extends_across_batches(spark, feed, places):
    for start, end in pairwise((0, 60, 60, 240, 241)):
        calls = [call(str(n), ended_at=at(20 * n)) for n in range(start, end)]
        sessions.start_caller_sessions(feed("calls", calls), *places).awaitTermination()
    assert collect_tuples(sessions.read_sessions(spark, places[0]), "calls_count") == [
        (241,)
    ]


@pytest.mark.parametrize("hot_rows", ["1", "1000"])
def test_sessions_include_duplicate_and_incomplete_calls(
    spark, feed, places, configured, hot_rows
):
    initial_calls = [
        *[call("twice", status="abandoned")] * 2,
        call("no end", ended_at=None),
        call("just within", ended_at=at(30, micros=-1), wait_seconds=None),
        call("just apart", ended_at=at(60, micros=-1), status=None, wait_seconds=None),
        call("never ends", customer_phone="+0 2", ended_at=None),
        call("withheld", customer_phone=""),
        call("unknown", customer_phone=None),
    ]
    tied_calls = [call("late tie", ended_at=at(30, micros=-1), status="voicemail")]
    with configured({HOT_KEY_THRESHOLD_CONF: hot_rows}):
        for calls in (initial_calls, [], tied_calls):
            sessions.start_caller_sessions(
                feed("calls", calls), *places
            ).awaitTermination()
    assert collect_tuples(sessions.read_sessions(spark, places[0])) == [
        ("+0 1", at(), at(30, micros=-1), 5, 2, 40, "voicemail"),
        ("+0 1", at(60, micros=-1), at(60, micros=-1), 1, None, None, None),
        ("+0 2", None, None, 1, 0, 10, "completed"),
    ]


def test_late_call_reranks_only_affected_windows(
    spark, store, feed, places, opened_files
):
    def run_leaderboards(calls):
        windows.start_leaderboards(
            feed("calls", calls), store.table("agents").read(), *places
        ).awaitTermination()

    run_leaderboards([call(str(day), ended_at=at(day * DAY)) for day in range(6)])
    with opened_files(places[0]) as scanned_files:
        run_leaderboards([call("late", ended_at=at(2))])
    assert len(scanned_files) == 1
    leaderboards = collect_tuples(
        windows.leaderboards_table(spark, places[0]).read(), "window_end", "calls_count"
    )
    assert leaderboards[:6] == [
        (at(2), 1),
        (at(4), 2),
        (at(6), 2),
        (at(8), 2),
        (at(10), 2),
        (at(12), 1),
    ]


def test_small_batch_rewrites_only_changed_agents(spark, feed, places):
    idle_events = [
        make_event(n, agent_id=f"idle {n}", status="abandoned") for n in range(100)
    ]
    live.start_agent_states(
        feed("call_events", [*idle_events, make_event(100)]), *places
    ).awaitTermination()
    files_before = list_parquet_files(places[0])
    later_event = make_event(101, agent_id=None, arrived_at=at(1))
    live.start_agent_states(
        feed("call_events", [later_event]), *places
    ).awaitTermination()
    assert (
        len(files_before) > 10
        and len(list_parquet_files(places[0]) - files_before) == 1
    )
    assert collect_tuples(spark.read.parquet(places[0]).groupBy("state").count()) == [
        ("available", 101)
    ]


@pytest.mark.parametrize("name", ["live_snapshot_stream", "last_minute_of_snapshots"])
def test_trimming_live_events_does_not_change_snapshots(
    spark, awkward_tables, awkward_dir, feed, monkeypatch, name
):
    monkeypatch.setattr("ringmeter.streaming.live._BATCHES_PER_TRIM", 1)
    job = JOBS[name]
    workspace = Workspace(spark, awkward_dir)
    messages = sorted(
        awkward_tables[job.table], key=lambda row: [row[column] for column in job.order]
    )
    for batch in (messages[:150], messages[150:-2], messages[-2:]):
        job.start(feed(job.table, batch), workspace).awaitTermination()
    assert_matches_sql(job.result(spark, workspace), name, awkward_dir)
    assert (
        spark.read.parquet(f"{workspace.checkpoint}/recent_events").count()
        < len(messages) / 2
    )


@pytest.mark.parametrize(
    ("table", "job", "most_passes"),
    [
        pytest.param("call_events", history.bulk_load, 1, id="bulk load"),
        pytest.param(
            "call_events",
            lambda _, df: live_replay.recent_trend(df).collect(),
            2,
            id="trend",
        ),
        pytest.param(
            "call_events",
            lambda _, df: live_replay.snapshot_series(df).collect(),
            4,
            id="series",
        ),
        pytest.param(
            "calls",
            lambda _, df: journeys.missed_call_recoveries(df).collect(),
            4,
            id="recoveries",
        ),
    ],
)
def test_job_stays_within_input_scan_limit(
    spark, awkward_dir, store, table, job, most_passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    input_df = Inputs(spark, awkward_dir).read(table)
    job(store, input_df.mapInArrow(count_rows, input_df.schema))
    assert 0 < rows_read.value <= most_passes * input_df.count()
