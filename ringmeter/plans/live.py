"""The live view: the last minutes of arrivals and what the agents are doing now.

Live figures go by arrival time and count every event, invalid and repeated ones too. The buffer reaches
back from the last arrival, so its figures stand still in silence, while agents lapse to available.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lead,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from ringmeter.functions.clock import (
    EPOCH,
    MICROSECOND,
    MINUTE,
    SECOND,
    ceil_to,
    from_micros,
    get_max_timestamp,
    to_micros,
    ceil_datetime,
)
from ringmeter.functions.measures import IS_UNANSWERED, percent
from ringmeter.operators.keyed import left_join_null_safe, last_per_key
from ringmeter.plans.admission import arrival_order, fill_defaults
from ringmeter.settings import DEFAULT_LIVE, LiveSettings

# How the tallies of a buffer combine, and what each arrival adds to them.
BUFFER_AGGREGATES = {
    "buffer_size": "sum",
    "wait_sum": "sum",
    "longest_wait": "max",
    "within_sla": "sum",
    "abandoned": "sum",
}
_EVENT_CONTRIBUTIONS = {
    "buffer_size": "1L",
    "wait_sum": "bigint(wait_seconds)",
    "longest_wait": "wait_seconds",
    "within_sla": "bigint(sla_met)",
    "abandoned": "bigint(status = 'abandoned')",
}
BUFFER_METRICS = (
    "longest_wait_sec",
    "avg_wait_sec",
    "calls_per_minute",
    "service_level",
    "abandonment_rate",
)


class SnapshotTime(NamedTuple):
    """When a snapshot is taken, and the last arrival that it sees."""

    at: datetime
    last_arrival: datetime


def to_buffer_contributions(events: DataFrame, *keep: str) -> DataFrame:
    """Each event as what it adds to the buffer."""
    return fill_defaults(events).selectExpr(
        *keep,
        "arrived_at",
        *(f"{sql} AS {name}" for name, sql in _EVENT_CONTRIBUTIONS.items()),
    )


def buffer_merge_aggregates() -> list[Column]:
    """Aggregates that combine the buffer tallies of several arrivals."""
    return [
        expr(f"coalesce({function}({name}), 0) AS {name}")
        for name, function in BUFFER_AGGREGATES.items()
    ]


def with_buffer_metrics(
    tallied: DataFrame, settings: LiveSettings = DEFAULT_LIVE
) -> DataFrame:
    """Add the five figures of a buffer. Whole numbers are truncated toward zero."""
    return tallied.withColumns(
        {
            "longest_wait_sec": expr("greatest(longest_wait, 0)"),
            "avg_wait_sec": expr("int(wait_sum div greatest(buffer_size, 1))"),
            "calls_per_minute": expr(
                f"int(buffer_size * {to_micros(MINUTE)} div {to_micros(settings.buffer)})"
            ),
            "service_level": percent("within_sla", "buffer_size"),
            "abandonment_rate": percent("abandoned", "buffer_size"),
        }
    )


def in_buffer(
    last_arrival: datetime | None, settings: LiveSettings = DEFAULT_LIVE
) -> Column:
    """Whether a row is in the buffer after ``last_arrival``; one exactly as old as the buffer is out."""
    return (
        col("arrived_at") > last_arrival - settings.buffer
        if last_arrival
        else lit(True)
    )


def agent_events(events: DataFrame) -> DataFrame:
    """The events that name an agent, with the columns that decide the agent's state."""
    named = fill_defaults(events.filter("agent_id != ''"))
    return named.select(
        "agent_id", *arrival_order(events), "status", "talk_seconds", "wrap_up_seconds"
    )


def latest_event_per_agent(events: DataFrame) -> DataFrame:
    """Each agent's last event, however old."""
    return last_per_key(agent_events(events), ["agent_id"], arrival_order(events))


def _busy_times(settings: LiveSettings) -> list[str]:
    def after_arrival(seconds: str) -> str:
        scaled = (
            f"if({IS_UNANSWERED}, 0, greatest(0L, {seconds})) * {to_micros(SECOND)}"
        )
        rounded_up = (
            f"({scaled} + {settings.time_divisor - 1}) div {settings.time_divisor}"
        )
        return f"timestamp_micros(unix_micros(arrived_at) + {rounded_up})"

    return [
        f"{after_arrival('talk_seconds')} AS talking_until",
        f"{after_arrival('bigint(talk_seconds) + greatest(wrap_up_seconds, 0)')} AS busy_until",
    ]


def with_busy_times(
    events: DataFrame, settings: LiveSettings = DEFAULT_LIVE
) -> DataFrame:
    """Add the first microseconds at which an event's agent is no longer talking and no longer busy."""
    return events.selectExpr("*", *_busy_times(settings))


def agent_state(now: Column | datetime | None) -> Column:
    """From an event's busy times, its agent's state at ``now``: 'in_call', 'wrap_up' or 'available'."""
    busy = when(col("talking_until") > now, "in_call").when(
        col("busy_until") > now, "wrap_up"
    )
    return busy.otherwise("available")


def with_agent_state(
    last_events: DataFrame, now: datetime | None, settings: LiveSettings = DEFAULT_LIVE
) -> DataFrame:
    """Add each agent's ``state`` at ``now``."""
    return with_busy_times(last_events, settings).withColumn("state", agent_state(now))


def busy_counts() -> list[Column]:
    """Aggregates that count the agents in a call and those wrapping up."""
    return [
        expr(f"count_if(state = '{state}') AS agents_{state}")
        for state in ("in_call", "wrap_up")
    ]


def agent_count_exprs(settings: LiveSettings = DEFAULT_LIVE) -> list[str]:
    """SQL for the three agent counts of a snapshot; whoever is not busy is available."""
    return [
        f"int(greatest({settings.total_agents} - agents_in_call - agents_wrap_up, 0)) AS agents_available",
        "int(agents_in_call) AS agents_in_call",
        "int(agents_wrap_up) AS agents_wrap_up",
    ]


def last_ticks(events: DataFrame, count: int) -> list[SnapshotTime]:
    """The ``count`` whole seconds up to the last arrival, or those since the first. Runs one narrow job."""
    seconds = events.dropna(subset="arrived_at").groupBy(ceil_to("arrived_at", SECOND))
    latest = (
        seconds.agg(unix_micros(F.max("arrived_at")).alias("last"))
        .orderBy(desc("last"))
        .limit(count)
    )
    if not (seen := sorted(from_micros(row.last) for row in latest.collect())):
        return []
    ticks = [
        ceil_datetime(seen[-1], SECOND) - back * SECOND
        for back in reversed(range(count))
    ]
    return [
        SnapshotTime(tick, seen[bisect_right(seen, tick) - 1])
        for tick in ticks
        if tick >= seen[0]
    ]


def _first_snapshot_position(moments: Sequence[SnapshotTime]) -> str:
    """SQL for the position of the first moment at or after a row's arrival. The last moment sees all."""
    late = f"greatest(unix_micros(arrived_at) - {to_micros(moments[0].at - EPOCH)}, 0)"
    return f"int(least(({late} + {to_micros(SECOND) - 1}) div {to_micros(SECOND)}, {len(moments) - 1}))"


def partial_buffer_aggregates(
    events: DataFrame, moments: Sequence[SnapshotTime], settings: LiveSettings
) -> DataFrame:
    """Tallies that combine, per ``position``, to the buffers at ``moments``, which lie a second apart.

    Events that are in the same buffers are tallied together first, which leaves two rows per moment at most.
    """
    starts = ", ".join(
        f"{to_micros(moment.last_arrival - settings.buffer - EPOCH)}L"
        for moment in moments
    )
    last = (
        f"size(filter(array({starts}), start -> start < unix_micros(arrived_at))) - 1"
    )
    held = events.filter(in_buffer(moments[0].last_arrival, settings))
    placed = to_buffer_contributions(
        held, f"{_first_snapshot_position(moments)} AS first", f"{last} AS last"
    )
    tallied = (
        placed.groupBy("first", "last")
        .agg(*buffer_merge_aggregates())
        .filter("first <= last")
    )
    return tallied.selectExpr(
        "explode(sequence(first, last)) AS position", *BUFFER_AGGREGATES
    )


def _busy_states(
    events: DataFrame, moments: Sequence[SnapshotTime], settings: LiveSettings
) -> DataFrame:
    """A ``state`` per ``position`` and agent, for the agents who are busy at any of the moments."""
    placed = agent_events(events).withColumn(
        "first", expr(_first_snapshot_position(moments))
    )
    deciding = with_busy_times(
        last_per_key(placed, ["agent_id", "first"], arrival_order(events)), settings
    )
    until = lead("first", default=len(moments)).over(
        Window.partitionBy("agent_id").orderBy("first")
    )
    spans = deciding.withColumn("until", until).filter(
        col("busy_until") > moments[0].at
    )
    positions = spans.withColumn(
        "position", expr("explode(sequence(first, until - 1))")
    )
    return positions.select(
        "position", agent_state(snapshot_time_column(moments)).alias("state")
    )


def snapshot_time_column(moments: Sequence[SnapshotTime]) -> Column:
    """The time of the moment that a row's ``position`` names."""
    return timestamp_seconds(unix_seconds(lit(moments[0].at)) + col("position"))


def _snapshot_columns(totals: DataFrame, settings: LiveSettings) -> DataFrame:
    figures = [*agent_count_exprs(settings), "0 AS agents_offline", *BUFFER_METRICS]
    return with_buffer_metrics(totals, settings).selectExpr(
        "position", *figures, "buffer_size", "events_processed"
    )


def build_snapshots(
    events: DataFrame,
    moments: Sequence[SnapshotTime],
    settings: LiveSettings = DEFAULT_LIVE,
) -> DataFrame:
    """The ``snapshot`` of a consumer's stored events at each of its ``last_ticks``, numbered by ``position``."""
    processed = events.agg(F.sum("stands_for")).scalar()
    parts = partial_buffer_aggregates(events, moments, settings)
    parts = parts.unionByName(
        _busy_states(events, moments, settings), allowMissingColumns=True
    )
    totals = parts.groupBy("position").agg(*buffer_merge_aggregates(), *busy_counts())
    return _snapshot_columns(totals.withColumn("events_processed", processed), settings)


def _is_after(column: str, time: datetime) -> str:
    # A bare time would be written into the generated code, which would then be compiled again at every beat.
    return f"array(unix_micros({column})) > array({to_micros(time - EPOCH)}L)"


def build_snapshot(
    events: DataFrame,
    moment: SnapshotTime,
    untrimmed_from: datetime,
    settings: LiveSettings = DEFAULT_LIVE,
) -> DataFrame:
    """The one-row snapshot of a consumer's stored events, with its ``buffer_size`` and ``events_processed``.

    Events before ``untrimmed_from`` have passed ``still_needed``, so the idle agents among them can be left out
    at once. It is a single scan and a short plan, since it is made every second.
    """
    is_held = _is_after("arrived_at", moment.last_arrival - settings.buffer)
    is_talking, is_busy = (
        _is_after(column, moment.at) for column in ("talking_until", "busy_until")
    )
    matters = f"agent_id != '' AND ({is_busy} OR {_is_after('arrived_at', untrimmed_from - MICROSECOND)})"
    per_agent = [
        f"{how}(if({is_held}, {_EVENT_CONTRIBUTIONS[name]}, NULL)) AS {name}"
        for name, how in BUFFER_AGGREGATES.items()
    ]
    overall = [
        f"coalesce({how}({name}), 0) AS {name}"
        for name, how in BUFFER_AGGREGATES.items()
    ]
    totals = events.sparkSession.sql(
        f"""SELECT 0 AS position, {", ".join(overall)}, coalesce(sum(events), 0) AS events_processed,
                count_if(state = 'in_call') AS agents_in_call, count_if(state = 'wrap_up') AS agents_wrap_up
            FROM (
                SELECT if({matters}, agent_id, NULL) AS agent, {", ".join(per_agent)}, sum(stands_for) AS events,
                    max_by(CASE WHEN {is_talking} THEN 'in_call' WHEN {is_busy} THEN 'wrap_up' END,
                        struct({", ".join(arrival_order(events))})) FILTER (WHERE {matters}) AS state
                FROM (SELECT *, {", ".join(_busy_times(settings))} FROM {{events}})
                GROUP BY agent)""",
        events=events,
    )
    return _snapshot_columns(totals, settings)


def compact_events(
    events: DataFrame,
    last_arrival: datetime | None,
    settings: LiveSettings = DEFAULT_LIVE,
) -> DataFrame:
    """A consumer's stored events trimmed to the buffer and to each agent's last, which alone names the agent.

    The rows that stay stand for no event. One more row, without a time, ``stands_for`` all so far.
    """
    order = arrival_order(events)
    last = (
        events.filter("agent_id != ''")
        .groupBy("agent_id")
        .agg(F.max(struct(*order)).alias("last"))
    )
    is_last = struct(*order) == col("last")
    kept = left_join_null_safe(events, last, ["agent_id"]).filter(
        is_last | in_buffer(last_arrival, settings)
    )
    kept = kept.withColumns(
        {"agent_id": when(is_last, col("agent_id")), "stands_for": lit(0)}
    )
    total = events.agg(F.sum("stands_for").alias("stands_for"))
    return (
        kept.drop("last")
        .dropna(subset="arrived_at")
        .unionByName(total, allowMissingColumns=True)
    )


def queue_staffing(
    events: DataFrame,
    agents: DataFrame,
    queues: DataFrame,
    settings: LiveSettings = DEFAULT_LIVE,
) -> DataFrame:
    """Per active queue at the last arrival: what its rostered agents are doing, beside its buffer."""
    now = get_max_timestamp(events, "arrived_at")
    busy = with_agent_state(latest_event_per_agent(events), now, settings).filter(
        "state != 'available'"
    )
    staff = (
        agents.filter("is_active")
        .join(busy, "agent_id", "left")
        .groupBy(col("primary_queue").alias("queue_id"))
        .agg(F.count("*").alias("agents_total"), *busy_counts())
    )
    recent = (
        to_buffer_contributions(
            events.filter(in_buffer(now, settings)), "queue AS queue_id"
        )
        .groupBy("queue_id")
        .agg(*buffer_merge_aggregates())
    )
    active = queues.filter("is_active").select("queue_id")
    joined = (
        active.join(staff, "queue_id", "left")
        .join(recent, "queue_id", "left")
        .fillna(0)
    )
    return with_buffer_metrics(joined, settings).selectExpr(
        "queue_id",
        "agents_total",
        "agents_in_call",
        "agents_wrap_up",
        "agents_total - agents_in_call - agents_wrap_up AS agents_available",
        "buffer_size AS recent_calls",
        "service_level",
        "longest_wait_sec",
    )
