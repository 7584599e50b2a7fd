"""Live consumers: snapshots of recent activity and the current state of each agent.

Snapshots are published as two JSON files, each replaced atomically. ``snapshot.json`` holds the latest under
``snapshot``, with ``written_at``, ``expires_at``, ``buffer_size`` and ``events_processed``. ``history.json``
is an array of recent snapshots, oldest first.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions import clock
from ringmeter.operators.keyed import last_per_key
from ringmeter.plans import intake, live
from ringmeter.plans.admission import fill_defaults
from ringmeter.schemas import (
    BOOLEAN,
    INT,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from ringmeter.settings import DEFAULT_LIVE, LiveSettings
from ringmeter.sources.files import FileSystem
from ringmeter.sources.scratch import cached
from ringmeter.sources.table import HashPartitioning, TransactionId, Table
from ringmeter.streaming import runner

log = logging.getLogger(__name__)

SNAPSHOT = schema(
    updated_at=TIMESTAMP,
    agents_available=INT,
    agents_in_call=INT,
    agents_wrap_up=INT,
    agents_offline=INT,
    longest_wait_sec=INT,
    avg_wait_sec=INT,
    calls_per_minute=INT,
    service_level=DOUBLE,
    abandonment_rate=DOUBLE,
)
AGENT_STATES = schema(
    agent_id=STRING,
    last_event_id=LONG,
    last_arrived_at=TIMESTAMP,
    last_status=STRING,
    state=STRING,
)

_RECENT_EVENTS = schema(
    arrived_at=TIMESTAMP,
    event_id=LONG,
    position=INT,
    agent_id=STRING,
    status=STRING,
    wait_seconds=INT,
    talk_seconds=INT,
    wrap_up_seconds=INT,
    sla_met=BOOLEAN,
    stands_for=LONG,
)
# Up to this many messages, or bytes of stored events, a single task costs less than the overhead of a shuffle.
_FEW_MESSAGES, _FEW_BYTES = 1_000, 2**20
# Compact the stored events after this many small micro-batches, or the equivalent number of messages.
_BATCHES_PER_TRIM = 16

# Builds snapshots from the stored events, their table and the timestamp of the last published snapshot.
SnapshotBuilder = Callable[
    [DataFrame, Table, datetime], list[tuple[live.SnapshotTime, Row]]
]


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Read the published snapshots, with their ``position`` (0 is the oldest) and raw JSON ``body``."""
    history_json = (
        FileSystem(spark, location).read_text(f"{location}/history.json") or "[]"
    )
    raw_df = spark.tvf.posexplode(from_json(lit(history_json), "array<string>")).toDF(
        "position", "body"
    )
    return raw_df.withColumn("fields", from_json("body", SNAPSHOT)).select(
        "position", "fields.*", "body"
    )


def read_snapshot(
    spark: SparkSession, location: str, now: datetime | None = None
) -> DataFrame:
    """Read the latest snapshot. Return no rows once it has expired, so readers can detect a dead consumer."""
    snapshot_json = (
        FileSystem(spark, location).read_text(f"{location}/snapshot.json") or "{}"
    )
    parsed_df = spark.range(1).select(
        from_json(
            lit(snapshot_json), schema(snapshot=SNAPSHOT, expires_at=TIMESTAMP)
        ).alias("file")
    )
    return parsed_df.filter(col("file.expires_at") > (now or clock.now())).select(
        "file.snapshot.*"
    )


def _store_events(
    events_table: Table,
    messages: DataFrame,
    txn_id: TransactionId,
    settings: LiveSettings,
) -> None:
    """Decode ``messages`` and append the events, periodically compacting the table first."""
    messages = messages.filter("arrived_at IS NOT NULL")
    message_count, earliest_micros = messages.selectExpr(
        "count(1)", "unix_micros(min(arrived_at))"
    ).collect()[0]
    if events_table.has_applied(txn_id) or not message_count:
        return
    if events_table.notes.get("untrimmed", 0) >= _BATCHES_PER_TRIM * _FEW_MESSAGES:
        events_table.replace_all(
            live.compact_events(
                events_table.read(), events_table.latest(), settings
            ).hint("rebalance"),
            untrimmed=0,
        )
    uncompacted_count = events_table.notes.get("untrimmed", 0)
    earliest_micros = (
        min(earliest_micros, events_table.notes["untrimmed_from"])
        if uncompacted_count
        else earliest_micros
    )

    decoded_df = intake.decode_messages(
        messages, spread=message_count > _FEW_MESSAGES
    ).filter("decoded")
    events = decoded_df.selectExpr("*", "message_id AS event_id", "1 AS stands_for")
    events_table.append(
        events,
        txn_id,
        untrimmed=uncompacted_count + max(message_count, _FEW_MESSAGES),
        untrimmed_from=earliest_micros,
    )


def _make_snapshot_publisher(
    spark: SparkSession,
    location: str,
    checkpoint: str,
    settings: LiveSettings,
    snapshot_builder: SnapshotBuilder,
) -> Callable[[DataFrame, TransactionId], None]:
    """Return a micro-batch handler that stores the batch's events and then replaces both JSON files."""
    events_table = Table(
        spark, f"{checkpoint}/recent_events", _RECENT_EVENTS, tracked="arrived_at"
    )
    output_fs = FileSystem(spark, location)
    checkpoint_fs = FileSystem(spark, checkpoint)

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        _store_events(events_table, batch_df, txn_id, settings)
        is_small = (
            not events_table.exists()
            or checkpoint_fs.size(events_table.path) <= _FEW_BYTES
        )
        events = events_table.read().coalesce(1) if is_small else events_table.read()

        history = output_fs.read_json(f"{location}/history.json") or []
        timestamps = [
            datetime.fromisoformat(snapshot["updated_at"]) for snapshot in history
        ]
        if not (
            new_snapshots := snapshot_builder(
                events, events_table, max(timestamps, default=clock.EPOCH)
            )
        ):
            return
        (first_time, _), (_, latest_row) = new_snapshots[0], new_snapshots[-1]
        history = [
            snapshot
            for timestamp, snapshot in zip(timestamps, history)
            if timestamp < first_time.at
        ]
        for snapshot_time, row in new_snapshots:
            history.append(
                {"updated_at": snapshot_time.at.isoformat()}
                | {name: row[name] for name in SNAPSHOT.names[1:]}
            )

        written_at = clock.now()
        payload = {
            "snapshot": history[-1],
            "buffer_size": latest_row.buffer_size,
            "events_processed": latest_row.events_processed,
        }
        payload |= {
            "written_at": written_at.isoformat(),
            "expires_at": (written_at + settings.expiry).isoformat(),
        }
        output_fs.replace_json(f"{location}/snapshot.json", payload)
        output_fs.replace_json(f"{location}/history.json", history[-settings.history :])
        log.info(
            "live: %d events processed, %d in the buffer",
            latest_row.events_processed,
            latest_row.buffer_size,
        )

    return process_batch


def start_snapshot(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    settings: LiveSettings = DEFAULT_LIVE,
    every: timedelta | None = None,
    now: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Publish a snapshot after each micro-batch of topic messages, which may arrive out of order.

    By default the snapshot is taken as of the latest arrival time. If a ``now`` clock is given, it is taken on
    every trigger as of that clock's time, so agent states expire and the snapshot stays fresh while the stream
    is idle. Each micro-batch appends only its own events.
    """

    def collect_snapshots(
        events: DataFrame, events_table: Table, last_snapshot_at: datetime
    ) -> list[tuple[live.SnapshotTime, Row]]:
        if not (as_of := now() if now else events_table.latest()):
            return []
        snapshot_time = live.SnapshotTime(as_of, events_table.latest() or as_of)
        uncompacted_from = clock.from_micros(
            events_table.notes.get("untrimmed_from", 0)
        )
        return [
            (snapshot_time, row)
            for row in live.build_snapshot(
                events, snapshot_time, uncompacted_from, settings
            ).collect()
        ]

    if now:
        # The heartbeat forces a micro-batch on every trigger. Its rows have a null arrived_at and are filtered out.
        messages = messages.unionByName(
            runner.create_heartbeat_stream(messages.sparkSession),
            allowMissingColumns=True,
        )
    publish = _make_snapshot_publisher(
        messages.sparkSession, location, checkpoint, settings, collect_snapshots
    )
    return runner.start(messages, publish, checkpoint, every)


def start_feed(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    settings: LiveSettings = DEFAULT_LIVE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish a snapshot for every whole second, including seconds with no events.

    Messages must be in arrival order. The latest snapshot is recomputed while events for that second keep
    arriving; earlier snapshots are final.
    """

    def collect_snapshots(
        events: DataFrame, events_table: Table, last_snapshot_at: datetime
    ) -> list[tuple[live.SnapshotTime, Row]]:
        ticks = [
            tick
            for tick in live.last_ticks(events, settings.history)
            if tick.at >= last_snapshot_at
        ]
        return (
            list(
                zip(
                    ticks,
                    sorted(live.build_snapshots(events, ticks, settings).collect()),
                )
            )
            if ticks
            else []
        )

    publish = _make_snapshot_publisher(
        messages.sparkSession, location, checkpoint, settings, collect_snapshots
    )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        runner.validate_batch_time_range(batch_df, "arrived_at", checkpoint, txn_id)
        publish(batch_df, txn_id)

    return runner.start(messages, process_batch, checkpoint, every)


def agent_states_table(spark: SparkSession, location: str) -> Table:
    """Open the table of current agent states: one row per agent, including the state expiry timestamps."""
    table_schema = extend_schema(
        AGENT_STATES, talking_until=TIMESTAMP, busy_until=TIMESTAMP
    )
    return Table(spark, location, table_schema, HashPartitioning("agent_id", count=16))


def start_agent_states(
    events: DataFrame,
    location: str,
    checkpoint: str,
    settings: LiveSettings = DEFAULT_LIVE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Track each agent's latest event in Spark's state store and upsert their state as of the latest arrival.

    Each micro-batch rewrites only the buckets that contain a new event or an expired state. Events without
    an agent are keyed by '', because they also advance the as-of time.
    """
    states_table = agent_states_table(events.sparkSession, location)
    columns = [
        "agent_id",
        "arrived_at",
        "event_id",
        "status",
        "talk_seconds",
        "wrap_up_seconds",
    ]
    latest_events = last_per_key(
        fill_defaults(events.select(*columns)), ["agent_id"], ["arrived_at", "event_id"]
    )
    column_renames = {
        name: f"last_{name}" for name in ("event_id", "arrived_at", "status")
    }
    updates_df = live.with_busy_times(latest_events, settings).withColumnsRenamed(
        column_renames
    )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        with cached(batch_df):
            if not (
                as_of := clock.get_max_timestamp(batch_df, "last_arrived_at")
            ) or states_table.has_applied(txn_id):
                return
            as_of = max(
                as_of,
                datetime.fromisoformat(
                    states_table.notes.get("now", as_of.isoformat())
                ),
            )
            changed_df = batch_df.filter("agent_id != ''")
            expired_df = (
                states_table.read()
                .filter("state != 'available'")
                .filter(col("state") != live.agent_state(as_of))
            )
            affected_buckets = states_table.layout.periods_of(
                changed_df.select("agent_id").union(expired_df.select("agent_id"))
            )
            retained_df = states_table.read(affected_buckets).join(
                changed_df, "agent_id", "left_anti"
            )
            merged_df = retained_df.unionByName(
                changed_df, allowMissingColumns=True
            ).withColumn("state", live.agent_state(as_of))
            states_table.replace_periods(
                affected_buckets, merged_df, txn_id, now=as_of.isoformat()
            )

    return runner.start(
        updates_df, process_batch, checkpoint, every, output_mode="update"
    )
