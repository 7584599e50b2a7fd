"""Tests for intake, topic publishing and call ingestion: validation, rejected rows and idempotency."""

import logging
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from ringmeter.functions.clock import EPOCH
from ringmeter.jobs import bootstrap, history, roster
from ringmeter.plans import admission
from ringmeter.queries import ingest
from ringmeter.schemas import EVENT_DEFAULTS, CALLS, EVENT_FIELDS, OPTIONAL_TEXT
from ringmeter.sources import topic
from ringmeter.sources.store import REQUIRED_TABLES, Store
from ringmeter.sources.table import TransactionId
from ringmeter.streaming.history import IngestCounts, ingest_messages, start_ingest
from ringmeter.streaming.intake import publish
from tests.compare import records, collect_tuples
from tests.rows import (
    make_agent,
    at,
    call,
    make_event,
    make_feed_row,
    make_df,
    make_payload,
    make_queue,
    make_request,
)
from tests.test_wire import expected_batch, expected_event


def test_bootstrap_warns_about_missing_tables_and_preserves_existing_ones(
    spark, tmp_path, caplog
):
    store = Store(spark, str(tmp_path))
    assert store.warn_about_missing_tables() == list(REQUIRED_TABLES)
    assert [record.levelno for record in caplog.records] == [logging.WARNING] * 4
    bootstrap.create_missing_tables(
        store, {"calls": make_df(spark, "calls", [call("a")])}
    )
    bootstrap.create_missing_tables(
        store, {"calls": make_df(spark, "calls", [call("b"), call("c")])}
    )
    assert collect_tuples(bootstrap.inspect_tables(store)) == [
        (name, True, int(name == "calls")) for name in sorted(REQUIRED_TABLES)
    ]


def test_every_accepted_event_is_published_with_its_message_key(
    spark, awkward_tables, awkward_dir
):
    expected = {}
    for request in awkward_tables["intake_requests"]:
        events_by_endpoint = {
            "/api/events": [expected_event(request["body"])],
            "/api/events/batch": expected_batch(request["body"]),
        }
        events = (
            events_by_endpoint.get(request["endpoint"])
            if request["http_method"] == "POST"
            else None
        )
        expected |= {
            (request["request_id"], position): event
            for position, event in enumerate(events or [])
            if event
        }

    published = records(ingest.intake_publish(spark, awkward_dir))
    assert len(published) == len(expected)
    for row in published:
        fields = expected[row["request_id"], row["position"]]
        assert expected_event(row["payload"]) == fields
        assert all(
            row[name] == fields[name]
            for name in ("call_id", "queue", "status", "wait_seconds", "ended_at")
        )
        assert row["message_key"] == (
            row["call_id"] or str(uuid.UUID(row["message_key"]))
        )
    generated_keys = [row["message_key"] for row in published if not row["call_id"]]
    assert len(set(generated_keys)) == len(generated_keys) > 1


def test_publish_stores_rejected_requests_and_is_idempotent_per_transaction(
    spark, store, tmp_path
):
    requests = [
        make_request(
            1,
            f"[{make_payload('a')},{make_payload('b')}]",
            endpoint="/api/events/batch",
        ),
        make_request(2, "{"),
        make_request(3, "{}", http_method="GET"),
        make_request(4, "{}", endpoint="/elsewhere"),
    ]
    folder_topic = topic.FolderTopic(spark, str(tmp_path / "topic"))
    requests_df = make_df(spark, "intake_requests", requests)
    for _ in range(2):
        assert publish(
            requests_df,
            folder_topic,
            store.table("refused_requests"),
            TransactionId("w", 0),
        ) == (4, 3, 2, 2)
    assert collect_tuples(folder_topic.read(), "message_key") == [("a",), ("b",)]
    rejected = collect_tuples(
        store.table("refused_requests").read(), "request_id", "reason", "body"
    )
    assert rejected == [
        (2, "bad_body", "{"),
        (3, "wrong_method", "{}"),
        (4, "unknown_endpoint", "{}"),
    ]


def test_republished_calls_decode_to_stored_values(spark, awkward_tables, awkward_dir):
    messages = {
        row["call_id"]: row
        for row in records(ingest.calls_republish(spark, awkward_dir))
    }
    assert len(messages) == len(awkward_tables["calls"])
    for stored_call in awkward_tables["calls"]:
        message = messages[stored_call["call_id"]]
        event = stored_call | {"queue": stored_call["queue_id"]}
        fields = {
            name: EVENT_DEFAULTS.get(name) if event[name] is None else event[name]
            for name in EVENT_FIELDS
        }
        omitted = {
            name
            for name in fields
            if fields[name] is None or (name in OPTIONAL_TEXT and not fields[name])
        }
        assert expected_event(message["payload"]) == fields
        assert message["field_names"] == sorted(fields.keys() - omitted)
        assert message["message_key"] == stored_call["call_id"]
        assert message["published_at"] == (
            stored_call["created_at"] or stored_call["ended_at"]
        )


def test_consumer_stores_and_forwards_valid_calls_and_quarantines_bad_messages(
    spark, store, tmp_path
):
    payloads = [
        make_payload("a", status="lost"),
        make_payload("a"),
        make_payload("a", wait_seconds=99),
        "<call/>",
        None,
    ]
    messages = [
        {"message_id": n, "arrived_at": at(n), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    source_topic = topic.FolderTopic(spark, str(tmp_path / "topic"))
    feed_path = str(tmp_path / "feed")
    source_topic.publish(make_df(spark, "topic_messages", messages), "first")
    start_ingest(
        source_topic.stream(),
        store,
        str(tmp_path / "checkpoint"),
        feed_location=feed_path,
    ).awaitTermination()

    assert collect_tuples(
        store.table("calls").read(), "call_id", "wait_seconds", "created_at"
    ) == [("a", 10, at(1))]
    assert collect_tuples(
        topic.FolderTopic(spark, feed_path, CALLS).read()
    ) == collect_tuples(store.table("calls").read())
    assert collect_tuples(store.table("quarantine").read(), "status", "reasons") == [
        ("lost", ["bad_status"])
    ]
    undecodable = collect_tuples(
        store.table("undecodable_messages").read(), "message_id", "payload", "reason"
    )
    assert undecodable == [(3, "<call/>", "not_wire_form"), (4, None, "empty_payload")]


def test_consumer_reports_ingest_counts(spark, store):
    payloads = [
        make_payload("a"),
        make_payload("a"),
        make_payload("b"),
        make_payload("c", queue="vip"),
        "{",
    ]
    rows = [
        {"message_id": n, "arrived_at": at(), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    messages = make_df(spark, "topic_messages", rows)
    assert ingest_messages(messages, store, TransactionId("w", 0)) == IngestCounts(
        5, 1, rejected=1, stored=2
    )
    assert ingest_messages(messages, store, TransactionId("w", 0)) == IngestCounts(
        5, 1, rejected=1, stored=0
    )
    assert (
        store.table("quarantine").read().count()
        == store.table("undecodable_messages").read().count()
        == 1
    )


def test_messages_round_trip_through_kafka_records(spark):
    message = {
        "message_id": 5,
        "position": 1,
        "arrived_at": at(micros=1),
        "message_key": "é",
        "payload": "{}",
    }
    produced_df = topic.to_kafka_records(make_df(spark, "topic_messages", [message]))
    consumed_df = produced_df.selectExpr(
        "*", "7L AS offset", "2 AS partition", "timestamp_seconds(0) AS timestamp"
    )
    assert records(topic.from_kafka_records(consumed_df)) == [message]
    headerless_df = topic.from_kafka_records(
        consumed_df.withColumn("headers", F.slice("headers", 1, 0))
    )
    assert collect_tuples(headerless_df) == [(7, 2, EPOCH, "é", "{}")]
    assert topic.open_topic(spark, "kafka://a:1,b:2/calls") == topic.KafkaTopic(
        spark, "a:1,b:2", "calls"
    )
    rate_limited_topic = topic.open_topic(
        spark, "kafka://a:1/calls?maxOffsetsPerTrigger=9"
    )
    assert rate_limited_topic.options == {"maxOffsetsPerTrigger": "9"}
    with pytest.raises(ValueError):
        topic.open_topic(spark, "kafka://a:1")


def test_bulk_load_reports_counts_and_is_idempotent(spark, store):
    invalid = make_event(1, "a", customer_rating=9)
    events = make_df(
        spark,
        "call_events",
        [
            invalid,
            invalid,
            make_event(2, "a"),
            make_event(3, ""),
            make_event(4, "") | {"call_id": None},
        ],
    )
    assert history.bulk_load(store, events) == history.LoadCounts(
        inserted=2, rejected=2, ignored=1
    )
    assert history.bulk_load(store, events) == history.LoadCounts(
        inserted=0, rejected=2, ignored=3
    )
    assert collect_tuples(store.table("calls").read(), "call_id") == [("",), ("a",)]
    assert collect_tuples(store.table("quarantine").read(), "event_id", "reasons") == [
        (1, ["bad_rating"])
    ]


@pytest.mark.parametrize("at_most", [None, 3, admission.MAX_BROADCAST_IDS + 1])
def test_existing_call_ids_are_ignored_regardless_of_batch_size(spark, at_most):
    events = make_df(
        spark,
        "call_events",
        [make_event(1, "old"), make_event(3, "new"), make_event(2, "new")],
    )
    new_events = admission.filter_new_events(
        events, make_df(spark, "calls", [call("old")]), at_most
    )
    assert collect_tuples(new_events, "event_id") == [(2,)]


def test_quarantine_replay_recovers_only_newly_valid_events(spark, store):
    events = [
        make_event(1, agent_id="bea"),
        make_event(2, agent_id="bea", status="lost"),
        make_event(3, queue="vip"),
    ]
    history.bulk_load(store, make_df(spark, "call_events", events))
    roster.upsert_agents(
        store, make_df(spark, "agent_feed", [make_feed_row(1, make_agent("bea"))])
    )
    assert collect_tuples(
        history.replay_quarantine(store), "call_id", "agent_was_unknown"
    ) == [("c1", True)]
    assert collect_tuples(history.replay_quarantine(store)) == []
    assert collect_tuples(store.table("calls").read(), "call_id") == [("c1",)]
    assert collect_tuples(store.table("quarantine").read(), "event_id", "reasons") == [
        (2, ["bad_status"]),
        (3, ["unknown_queue"]),
    ]


def test_feed_loads_store_rejected_rows_and_are_idempotent(spark, store):
    agents = [
        make_feed_row(
            1, make_agent("ann", full_name="Ann B", hire_date=date(2024, 1, 1))
        ),
        make_feed_row(2, make_agent("bea", email="ann@example.test")),
        make_feed_row(3, make_agent("x" * 51, hire_date=None)),
    ]
    queues = [
        make_feed_row(1, make_queue("sales", priority=9)),
        make_feed_row(2, make_queue("vip", queue_name=None)),
        make_feed_row(3, make_queue("vip", priority=None)),
    ]
    for _ in range(2):
        roster.upsert_agents(store, make_df(spark, "agent_feed", agents))
        roster.insert_queues(store, make_df(spark, "queue_feed", queues))

    assert collect_tuples(store.table("agents").read(), "full_name", "hire_date") == [
        ("Ann B", date(2020, 1, 1))
    ]
    rejected = collect_tuples(
        store.table("refused_agents").read(), "feed_id", "reasons"
    )
    assert rejected == [(2, ["email_taken"]), (3, ["missing_value", "too_long"])]
    assert collect_tuples(store.table("queues").read(), "queue_id", "priority") == [
        ("sales", 1),
        ("vip", 1),
    ]
    assert collect_tuples(
        store.table("refused_queues").read(), "feed_id", "reasons"
    ) == [(2, ["missing_value"])]
