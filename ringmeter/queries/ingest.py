"""Ingestion queries: the intake, the event topic, the call history and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from ringmeter.jobs import bootstrap, history, restore, roster
from ringmeter.plans import audits, intake, integrity
from ringmeter.queries.workspace import Workspace
from ringmeter.schemas import RESTORED_TABLES, EVENT_FIELDS
from ringmeter.sources.inputs import Inputs, read_tables
from ringmeter.sources.scratch import materialize_parquet
from ringmeter.sources.store import REQUIRED_TABLES, Store
from ringmeter.streaming.history import start_ingest
from ringmeter.streaming.intake import read_counters, start_counters, start_publishing


def store_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the startup check on an empty store, before and after creating and loading its four tables.

    Returns one row per phase and table, with an existence flag and a row count.
    """
    workspace = Workspace(spark, data_dir)
    store = Store(spark, workspace.output)
    before_df = bootstrap.inspect_tables(store).selectExpr("'before' AS phase", "*")
    bootstrap.create_missing_tables(
        store, {name: workspace.inputs.read(name) for name in REQUIRED_TABLES}
    )
    return before_df.union(
        bootstrap.inspect_tables(store).selectExpr("'after' AS phase", "*")
    )


def _read_table_copies(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: Inputs(spark, data_dir).read(copy_name)
        for name, copy_name in RESTORED_TABLES.items()
    }


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each of the 59 constraints on the four stored tables.

    Returns one row per table, column and rule. Files do not enforce constraints, so run this after a load.
    """
    return integrity.violations(
        {name: Inputs(spark, data_dir).read(name) for name in REQUIRED_TABLES}
    )


def restored_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in a copy of the store, to show what a restore would reject.

    Returns one row per table, column and rule.
    """
    return integrity.violations(_read_table_copies(spark, data_dir))


def store_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a consistent store from a corrupted copy and return the outcome for each row.

    A row is loaded unless it is invalid, references an agent or queue that was not loaded, or duplicates the
    key or email of an earlier row. Rejected rows are saved in full alongside the new store.
    """
    return restore.restore(
        Store(spark, Workspace(spark, data_dir).output),
        _read_table_copies(spark, data_dir),
    )


def intake_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each intake request and count its events.

    Returns one row per request with its HTTP status: 404 for an unknown endpoint, 405 for a method other
    than POST, 400 for a body that cannot be decoded, and 202 otherwise.
    """
    return intake.build_responses(
        intake.validate_requests(*read_tables(spark, data_dir, "intake_requests"))
    )


def intake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events of all accepted requests and return the keyed messages on the topic.

    Returns one row per event, identified by request id and position, with five event fields for inspection.
    Rejected requests are written to a separate table.
    """
    workspace = Workspace(spark, data_dir)
    requests = workspace.inputs.stream("intake_requests")
    start_publishing(
        requests, workspace.topic, workspace.store(), workspace.checkpoint
    ).awaitTermination()
    preview_schema = "call_id string, queue string, status string, wait_seconds int, ended_at timestamp_ltz"
    return (
        workspace.topic.read()
        .withColumn("event", from_json("payload", preview_schema))
        .selectExpr(
            "message_id AS request_id",
            "position",
            "arrived_at AS published_at",
            "message_key",
            "payload",
            "event.*",
        )
    )


def stream_intake_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-minute counts of intake requests, rejections and events, with a running total.

    Returns one row per minute with requests, so operators can see when a sender stopped or began to fail.
    """
    workspace = Workspace(spark, data_dir)
    start_counters(
        workspace.inputs.stream("intake_requests"),
        workspace.output,
        workspace.checkpoint,
    ).awaitTermination()
    return read_counters(spark, workspace.output)


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed events, and dead-letter undecodable messages with their payload.

    Returns one row per message. Only the format is checked here; values are validated when they are stored.
    """
    workspace = Workspace(spark, data_dir)
    decoded = materialize_parquet(
        intake.decode_messages(workspace.inputs.read("topic_messages")),
        partition_by="decoded",
    )
    Store(spark, workspace.output).table("undecodable_messages").append(
        intake.undecodable_messages(decoded)
    )
    return decoded.select("message_id", "decoded", *EVENT_FIELDS)


def calls_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the full call history to a new topic and return its messages.

    Returns one row per call, with the field names in its payload. Use this to backfill a new consumer or to
    rebuild a store.
    """
    workspace = Workspace(spark, data_dir)
    workspace.topic.publish(
        intake.calls_to_messages(workspace.inputs.read("calls")), "history"
    )
    return workspace.topic.read().selectExpr(
        "from_json(payload, 'call_id string').call_id AS call_id",
        "message_key",
        "arrived_at AS published_at",
        "payload",
        "sort_array(json_object_keys(payload)) AS field_names",
    )


def history_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return the calls added to the call history.

    Returns one row per new call id, taken from its first valid message. Messages that fail decoding or
    validation are saved with the rejection reason.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store("calls", "agents", "queues")
    initial_version = store.table("calls").version
    start_ingest(
        workspace.inputs.stream("topic_messages"), store, workspace.checkpoint
    ).awaitTermination()
    return store.table("calls").read_after(initial_version)


def history_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load an event backlog, keeping the first valid event per call id, and return the call history.

    Existing calls are unchanged. New calls use their event's arrival time as their ingestion time.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store("calls", "agents", "queues")
    history.bulk_load(store, workspace.inputs.read("call_events"))
    return store.table("calls").read()


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate events and return the quarantined ones, each with every rule it violates.

    Returns one row per rejected event, even if it was read more than once. See ``admission.EVENT_RULES``.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store("agents", "queues")
    history.quarantine_rejected(
        store,
        history.validate_against_store(store, workspace.inputs.read("call_events")),
    )
    return (
        store.table("quarantine")
        .read()
        .select("event_id", "call_id", "arrived_at", "reasons")
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined events after loading the agent and queue feeds, and return the recovered calls.

    Events often arrive before a new agent is on the roster. Returns one row per call that the initial load
    rejected and the replay stored, indicating whether its agent or its queue was unknown.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store("calls", "agents", "queues")
    history.bulk_load(store, workspace.inputs.read("call_events"))
    roster.upsert_agents(store, workspace.inputs.read("agent_feed"))
    roster.insert_queues(store, workspace.inputs.read("queue_feed"))
    return history.replay_quarantine(store)


def duplicate_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call ids delivered more than once, and whether the deliveries conflict.

    Returns one row per duplicated id. The history keeps only the first version of a call, so a sender's
    later corrections are visible only here.
    """
    return audits.duplicate_calls(*read_tables(spark, data_dir, "call_events", "calls"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered events per day and queue by outcome: re-read, rejected, known, duplicate or new.

    Every delivered row has exactly one outcome, which accounts for any difference between the senders'
    counts and the history.
    """
    return audits.reconcile_events(
        *read_tables(spark, data_dir, "call_events", "calls", "agents", "queues")
    )


def call_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored calls with inconsistent flags, timestamps or fields.

    Returns one row per call and violated rule. These calls are valid and count toward the KPIs, but indicate
    a faulty sender.
    """
    return audits.inconsistent_calls(*read_tables(spark, data_dir, "calls"))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from call end to event arrival, per day and queue.

    Returns the exact median, 99th percentile and maximum, and counts the events that arrived early due to
    clock skew or too late for a window.
    """
    return audits.arrival_lags(*read_tables(spark, data_dir, "call_events"))
