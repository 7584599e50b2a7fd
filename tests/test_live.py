"""Tests for the live view and the services that run on wall-clock time."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from ringmeter.functions import clock
from ringmeter.plans import live, live_replay
from ringmeter.queries.catalogue import QUERIES, get_reference_sql
from ringmeter.schemas import CALL_EVENTS, INTAKE_REQUESTS
from ringmeter.settings import LiveSettings
from ringmeter.sources.readers import stream_files
from ringmeter.sources.topic import FolderTopic
from ringmeter.streaming import runner, services, windows
from ringmeter.streaming.live import SNAPSHOT, read_snapshot, start_snapshot
from tests.compare import run_sql, collect_tuples
from tests.rows import at, make_event, make_df, make_payload, make_request, write_file
from tests.test_streams_resume import fail_after_each_commit


@pytest.fixture
def topic(spark, tmp_path):
    """Return a topic with two events at noon, one of them invalid, and a later undecodable message."""
    payloads = {
        at(): make_payload("a"),
        at(micros=-1): json.dumps({"wait_seconds": 5}),
        at(9): "{",
    }
    messages = [
        {"message_id": n, "arrived_at": arrived_at, "payload": payloads[arrived_at]}
        for n, arrived_at in enumerate(payloads)
    ]
    folder_topic = FolderTopic(spark, str(tmp_path / "topic"))
    folder_topic.publish(make_df(spark, "topic_messages", messages), "first")
    return folder_topic


def test_rolling_metrics_include_duplicate_and_incomplete_events(spark):
    events = [
        *[make_event(1, status="abandoned", wait_seconds=30)] * 2,
        make_event(2, arrived_at=at(1), status=None, wait_seconds=None, sla_met=None),
        make_event(3, arrived_at=at(5, micros=-1), wait_seconds=-80),
        make_event(4, arrived_at=at(6), wait_seconds=-1),
        make_event(5, arrived_at=None),
    ]
    assert collect_tuples(
        live_replay.metrics_per_arrival(make_df(spark, "call_events", events))
    ) == [
        (None, 1, 10, 10, 0, 100, 0),
        (at(), 2, 30, 30, 0, 100, 100),
        (at(1), 3, 20, 30, 0, 200 / 3, 200 / 3),
        (at(5, micros=-1), 4, -5, 30, 0, 75, 50),
        (at(6), 2, -40, 0, 0, 100, 0),
    ]
    assert live_replay.metrics_per_arrival(make_df(spark, "call_events", [])).isEmpty()


@pytest.mark.parametrize(
    ("divisor", "micros", "state"),
    [
        (10, 9_999_999, "in_call"),
        (10, 10**7, "wrap_up"),
        (10, 15 * 10**6, "available"),
        (3, 33_333_333, "in_call"),
        (3, 33_333_334, "wrap_up"),
    ],
)
def test_agent_state_transitions_have_microsecond_precision(
    spark, divisor, micros, state
):
    events = make_df(
        spark, "call_events", [make_event(1, talk_seconds=100, wrap_up_seconds=50)]
    )
    settings = LiveSettings(time_divisor=divisor)
    agent_states = live.with_agent_state(
        live.latest_event_per_agent(events), at(micros=micros), settings
    )
    assert collect_tuples(agent_states, "state") == [(state,)]


def test_buffer_is_unchanged_between_events_while_agents_become_available(spark):
    later_event = make_event(2, arrived_at=at(60), agent_id=None, wait_seconds=-7)
    events = make_df(spark, "call_events", [make_event(1), later_event])
    series = collect_tuples(
        live_replay.snapshot_series(events),
        "updated_at",
        "agents_in_call",
        "agents_wrap_up",
        "avg_wait_sec",
    )
    assert series == [
        (at(), 1, 0, 10),
        (at(seconds=8), 0, 1, 10),
        (at(seconds=9), 0, 0, 10),
        (at(60), 0, 0, -7),
    ]
    trend = collect_tuples(live_replay.recent_trend(events), "position", "avg_wait_sec")
    assert trend == [(position, 10) for position in range(59)] + [(59, -7)]


def test_trend_starts_at_first_arrival(spark):
    events = make_df(
        spark,
        "call_events",
        [
            make_event(1, arrived_at=at(micros=1)),
            make_event(2, arrived_at=at(seconds=2)),
        ],
    )
    assert collect_tuples(
        live_replay.recent_trend(events), "position", "updated_at"
    ) == [
        (0, at(seconds=1)),
        (1, at(seconds=2)),
    ]


def test_snapshot_expires_after_thirty_seconds(spark, topic, tmp_path):
    location = str(tmp_path / "snapshot")
    assert read_snapshot(spark, location).isEmpty()
    settings = LiveSettings(total_agents=3)
    start_snapshot(
        topic.stream(), location, str(tmp_path / "checkpoint"), settings
    ).awaitTermination()

    document = json.loads(Path(location, "snapshot.json").read_text())
    assert (document["events_processed"], document["buffer_size"]) == (2, 2)
    assert document["snapshot"]["updated_at"] == at().isoformat()
    expires_at = datetime.fromisoformat(document["expires_at"])
    assert expires_at - datetime.fromisoformat(document["written_at"]) == timedelta(
        seconds=30
    )
    snapshot_df = read_snapshot(spark, location, expires_at - clock.MICROSECOND)
    assert collect_tuples(
        snapshot_df, "agents_available", "avg_wait_sec", "service_level"
    ) == [(2, 7, 50)]
    assert read_snapshot(spark, location, expires_at).isEmpty()


def test_periodic_trigger_updates_snapshot_without_new_messages(spark, topic, tmp_path):
    location = str(tmp_path / "snapshot")
    timestamps = []

    def fake_now():
        timestamps.append(at(10 * len(timestamps)))
        return timestamps[-1]

    def start_query():
        return start_snapshot(
            topic.stream(),
            location,
            str(tmp_path / "checkpoint"),
            every=clock.SECOND,
            now=fake_now,
        )

    services.supervise_services(
        {"live": start_query}, until=lambda running: len(timestamps) > 2, max_restarts=0
    )
    first, second, *_ = json.loads(Path(location, "history.json").read_text())
    assert (first["updated_at"], first["agents_available"]) == (at().isoformat(), 19)
    assert second == first | {
        "updated_at": at(10).isoformat(),
        "agents_available": 20,
        "agents_in_call": 0,
    }


def test_events_for_closed_intervals_go_to_late_events_table(spark, store, tmp_path):
    arrival_times = [at(12, micros=-1), at(12)]
    write_file(
        tmp_path / "in" / "1.parquet",
        "call_events",
        [
            make_event(n, arrived_at=arrived_at)
            for n, arrived_at in enumerate(arrival_times)
        ],
    )
    events = stream_files(spark, str(tmp_path / "in"), CALL_EVENTS)
    location = str(tmp_path / "out")
    dimensions = store.table("agents").read(), store.table("queues").read()
    windows.start_closed_intervals(
        events, *dimensions, location, str(tmp_path / "checkpoint")
    ).awaitTermination()
    closed_intervals = windows.closed_intervals_table(spark, location).read()
    assert collect_tuples(closed_intervals, "interval_start", "calls_count") == [
        (at(), 1)
    ]
    assert collect_tuples(
        windows.open_late_events_table(spark, location).read(), "event_id"
    ) == [(1,)]


def test_catch_up_is_incremental(spark, store, tmp_path):
    write_file(
        tmp_path / "in" / "1.parquet",
        "intake_requests",
        [make_request(1, make_payload("a"))],
    )
    requests = stream_files(spark, str(tmp_path / "in"), INTAKE_REQUESTS)
    deployment = services.Deployment(
        requests, FolderTopic(spark, str(tmp_path / "t")), store, str(tmp_path / "c")
    )
    first_result = collect_tuples(deployment.catch_up())
    write_file(
        tmp_path / "in" / "2.parquet",
        "intake_requests",
        [make_request(2, make_payload("a"))],
    )
    assert collect_tuples(deployment.catch_up()) == first_result
    assert store.table("calls").read().count() == 1
    assert store.table("global_metrics").read().count() == len(first_result)


def test_supervisor_restarts_failed_service_without_affecting_others(spark, tmp_path):
    batch_ids = {"flaky": [], "steady": []}

    def make_starter(name):
        def process_batch(batch_df, txn):
            batch_ids[name].append(txn.number)
            if name == "flaky" and len(batch_ids[name]) < 3:
                raise RuntimeError("failed on purpose")

        return lambda: runner.start(
            runner.create_heartbeat_stream(spark),
            process_batch,
            str(Path(tmp_path, name)),
            clock.SECOND,
        )

    starters = {name: make_starter(name) for name in batch_ids}
    restarts = services.supervise_services(
        starters,
        lambda running: len(batch_ids["flaky"]) > 3,
        timedelta(0),
        max_restarts=5,
    )
    assert restarts == {"flaky": 2}
    assert batch_ids["flaky"][:4] == [0, 0, 0, 1]
    assert batch_ids["steady"] == list(range(len(batch_ids["steady"])))
    assert not spark.streams.active


def test_supervisor_raises_startup_error_after_max_restarts():
    def fail_to_start():
        raise OSError("unreachable on purpose")

    with pytest.raises(OSError):
        services.supervise_services(
            {"broken": fail_to_start}, pause=timedelta(0), max_restarts=1
        )


def test_services_process_requests_end_to_end_despite_failures(
    spark, awkward_dir, monkeypatch, tmp_path
):
    pending_failures = dict.fromkeys(
        ("refused_requests", "quarantine", "recent_events"), True
    )
    fail_after_each_commit(
        monkeypatch, lambda table: pending_failures.pop(Path(table.path).name, False)
    )
    monkeypatch.setattr(
        "ringmeter.queries.workspace.new_folder", lambda spark, label: str(tmp_path)
    )
    report = QUERIES["services_continuous_run"](spark, awkward_dir)
    assert collect_tuples(report.filter("restarts = 1"), "service") == [
        ("history",),
        ("intake",),
        ("live",),
    ]
    service_counts = dict(collect_tuples(report, "service", "amount"))
    published_count = sum(
        run_sql(get_reference_sql("intake_responses"), awkward_dir)[
            "events_received"
        ].to_pylist()
    )
    assert service_counts["intake"] == service_counts["live"] == published_count
    assert 0 < service_counts["history"] < published_count
    assert service_counts["analyser"] > 0 and service_counts["dashboard"] == 9

    dashboard_dir = tmp_path / "store" / "dashboard"
    documents = {
        path.stem: json.loads(path.read_text()) for path in dashboard_dir.glob("*.json")
    }
    assert (
        documents["snapshot"]["snapshot"].keys()
        == documents["history"][-1].keys()
        == set(SNAPSHOT.names)
    )
    lines = [
        line
        for part in documents["agent_directory"]["files"]
        for line in (dashboard_dir / part).read_bytes().splitlines()
    ]
    active_ids = (
        run_sql(get_reference_sql("active_agents"), awkward_dir)
        .sort_by("position")["agent_id"]
        .to_pylist()
    )
    assert [json.loads(line)["entry"]["agent_id"] for line in lines] == active_ids
    assert (
        json.loads((dashboard_dir.parent / "intake_totals.json").read_text())[
            "events_published"
        ]
        == published_count
    )
