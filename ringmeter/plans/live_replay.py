"""Replay the event log to reconstruct the live view after each arrival and at each one-second tick."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    sequence,
    struct,
)

from ringmeter.functions import clock, display
from ringmeter.functions.clock import (
    HOUR,
    SECOND,
    ceil_to,
    seconds_between,
    shift_timestamp,
    interval_index,
)
from ringmeter.operators.hot_keys import with_skew_aware_running_aggregates
from ringmeter.operators.keyed import (
    left_join_null_safe,
    broadcast_if_small,
    last_per_key,
)
from ringmeter.operators.scan import RunningAggregate, with_running_aggregates
from ringmeter.operators.spread import filled_tasks
from ringmeter.operators.trailing import rolling_aggregate
from ringmeter.plans import live
from ringmeter.plans.admission import arrival_order
from ringmeter.settings import DEFAULT_LIVE, LiveSettings
from ringmeter.sources.scratch import materialize_checkpoint

# Arrivals are sorted in time blocks of this length, each with at most ten million distinct timestamps.
_ARRIVAL_BLOCK = 10 * SECOND
# Each arrival expands to two rows that are sorted twice, so one input split needs several tasks.
_TASKS_PER_SPLIT = 3


def metrics_per_arrival(
    events: DataFrame, settings: LiveSettings = DEFAULT_LIVE
) -> DataFrame:
    """Compute the buffer metrics as of each distinct arrival time."""
    contributions = live.to_buffer_contributions(events)
    per_timestamp = contributions.groupBy("arrived_at").agg(
        *live.buffer_merge_aggregates()
    )
    num_partitions = _TASKS_PER_SPLIT * filled_tasks(events)
    # Compute block totals from the log, where a block's rows are mostly co-located. per_timestamp is shuffled.
    buffer_totals = rolling_aggregate(
        per_timestamp,
        "arrived_at",
        settings.buffer,
        live.BUFFER_AGGREGATES,
        _ARRIVAL_BLOCK,
        contributions,
        num_partitions,
    )
    return live.with_buffer_metrics(buffer_totals, settings).select(
        "arrived_at",
        "buffer_size",
        "avg_wait_sec",
        "longest_wait_sec",
        "calls_per_minute",
        "service_level",
        "abandonment_rate",
    )


def _aggregate_by_tick(df: DataFrame) -> DataFrame:
    return df.groupBy("tick").agg(
        F.max("arrived_at").alias("arrived_at"), *live.buffer_merge_aggregates()
    )


def _per_second_aggregates(events: DataFrame) -> DataFrame:
    """Checkpoint the partial aggregates and last arrival per ``tick`` (arrival time rounded up to the second)."""
    return materialize_checkpoint(
        _aggregate_by_tick(
            live.to_buffer_contributions(events).withColumn(
                "tick", ceil_to("arrived_at", SECOND)
            )
        )
    )


def _metrics_per_tick(
    events: DataFrame, per_second: DataFrame, settings: LiveSettings
) -> DataFrame:
    """Return the last arrival and the buffer metrics as of that arrival for each ``tick`` with new events.

    A buffer covers a range of whole seconds plus a partial second at its start. Both parts are pre-aggregated
    per second, so downstream work scales with the time range rather than with event volume.
    """
    contributions = live.to_buffer_contributions(events).withColumn(
        "tick", ceil_to("arrived_at", SECOND)
    )
    whole_seconds = rolling_aggregate(
        per_second, "tick", settings.buffer, live.BUFFER_AGGREGATES
    )

    buffer_starts = per_second.select(
        "tick", shift_timestamp("arrived_at", -settings.buffer).alias("buffer_start")
    )
    buffer_starts = broadcast_if_small(buffer_starts, per_second.count(), row_bytes=50)
    shifted = contributions.withColumn("tick", shift_timestamp("tick", settings.buffer))
    partial_seconds = left_join_null_safe(shifted, buffer_starts, ["tick"]).filter(
        "arrived_at > buffer_start"
    )

    buffer_totals = _aggregate_by_tick(
        whole_seconds.unionByName(partial_seconds.drop("buffer_start"))
    )
    return live.with_buffer_metrics(buffer_totals, settings)


def _agent_state_deltas(events: DataFrame, settings: LiveSettings) -> DataFrame:
    """Compute the per-tick change in the number of ``talking`` and ``wrapping_up`` agents.

    An event determines its agent's state from its own tick until the tick of that agent's next event.
    """
    with_tick = live.agent_events(events).withColumn(
        "tick", ceil_to("arrived_at", SECOND)
    )
    latest_events = live.with_busy_times(
        last_per_key(with_tick, ["tick", "agent_id"], arrival_order(events)), settings
    )
    with_next_tick = with_skew_aware_running_aggregates(
        latest_events.select("agent_id", "tick", "talking_until", "busy_until"),
        "agent_id",
        ["tick"],
        {"next_tick": RunningAggregate("min", "tick", "after")},
        sized_like=with_tick,
    )
    end_ticks = {
        name: least(ceil_to(name, SECOND), "next_tick")
        for name in ("talking_until", "busy_until")
    }
    return (
        with_next_tick.withColumns(end_ticks)
        .selectExpr(
            "stack(3, tick, 1, 1, talking_until, -1, 0, busy_until, 0, -1) AS (tick, talking, busy)"
        )
        .groupBy("tick")
        .agg(
            expr("sum(talking) AS talking"), expr("sum(busy - talking) AS wrapping_up")
        )
    )


def snapshot_series(
    events: DataFrame, settings: LiveSettings = DEFAULT_LIVE
) -> DataFrame:
    """Return the per-second snapshots through the last arrival, dropping consecutive duplicates.

    Rows are only generated for ticks at which an event arrives or an agent's state expires.
    """
    per_second = _per_second_aggregates(events)
    final_tick = clock.get_max_timestamp(per_second, "tick") or clock.EPOCH
    new_buffer = struct("tick", struct(*live.BUFFER_METRICS).alias("figures")).alias(
        "new_buffer"
    )
    buffer_metrics = _metrics_per_tick(events, per_second, settings).select(
        "tick", new_buffer
    )
    agent_deltas = _agent_state_deltas(events, settings).filter(
        col("tick") <= final_tick
    )
    changes = agent_deltas.join(buffer_metrics, "tick", "full").fillna(0)

    running_aggs = {
        "agents_in_call": RunningAggregate("sum", "talking", "through"),
        "agents_wrap_up": RunningAggregate("sum", "wrapping_up", "through"),
        "old_buffer": RunningAggregate("max", "new_buffer", "before"),
    }
    has_changed = """talking != 0 OR wrapping_up != 0
        OR old_buffer IS NULL OR new_buffer.figures != old_buffer.figures"""
    return (
        with_running_aggregates(
            changes, [], ["tick"], running_aggs, interval_index("tick", HOUR)
        )
        .filter(has_changed)
        .withColumn("figures", coalesce("new_buffer.figures", "old_buffer.figures"))
        .selectExpr(
            "tick AS updated_at", *live.agent_count_exprs(settings), "figures.*"
        )
    )


def recent_trend(events: DataFrame, settings: LiveSettings = DEFAULT_LIVE) -> DataFrame:
    """Return the last minute of snapshots with their display bands.

    After finding the snapshot times, this reads only the events in their buffers.
    """
    snapshot_times = live.last_ticks(events, settings.history) or [
        live.SnapshotTime(clock.EPOCH, clock.EPOCH)
    ]
    buffer_totals = (
        live.partial_buffer_aggregates(events, snapshot_times, settings)
        .groupBy("position")
        .agg(*live.buffer_merge_aggregates())
    )
    return live.with_buffer_metrics(buffer_totals, settings).select(
        "position",
        live.snapshot_time_column(snapshot_times).alias("updated_at"),
        "service_level",
        "abandonment_rate",
        "avg_wait_sec",
        display.sla_band("service_level").alias("sla_band"),
        display.abandonment_band("abandonment_rate").alias("abandonment_band"),
        display.wait_band("avg_wait_sec").alias("wait_band"),
    )


def snapshot_reads(
    events: DataFrame, settings: LiveSettings = DEFAULT_LIVE
) -> DataFrame:
    """Count the once-per-second polls that read each snapshot before it is replaced or expires.

    Assumes that every arrival writes a snapshot.
    """
    # The next snapshot only matters if it is written before expiry, so time buckets can be sorted independently.
    # Each bucket also includes the first snapshots of the following one.
    bucket_width = 100 * (settings.expiry + SECOND)
    primary_bucket = interval_index("tick", bucket_width)
    buckets = sequence(
        interval_index(
            shift_timestamp("tick", -settings.expiry - SECOND), bucket_width
        ),
        primary_bucket,
    )
    next_tick = lead("tick").over(Window.partitionBy("stretch").orderBy("tick"))
    first_miss = least(
        next_tick, ceil_to(shift_timestamp("arrived_at", settings.expiry), SECOND)
    )
    return (
        _metrics_per_tick(events, _per_second_aggregates(events), settings)
        .withColumn("stretch", explode(buckets))
        .withColumn("first_miss", first_miss)
        .filter((col("stretch") == primary_bucket) & (col("first_miss") > col("tick")))
        .select(
            col("arrived_at").alias("updated_at"),
            "buffer_size",
            "service_level",
            col("tick").alias("first_read_at"),
            shift_timestamp("first_miss", -SECOND).alias("last_read_at"),
            seconds_between("tick", "first_miss").cast("int").alias("reads"),
        )
    )
