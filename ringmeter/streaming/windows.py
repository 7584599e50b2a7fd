"""Windowed aggregations over call end time, updated incrementally as calls and events arrive.

Jobs whose windows never close store their aggregates in day-partitioned tables rather than the state store.
They need no watermark and never drop late calls, and a micro-batch touches only the days its calls ended on.
"""

from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions.clock import (
    DAY,
    floor_to,
    from_micros,
    shift_timestamp,
    timestamp_sequence,
)
from ringmeter.functions.measures import (
    QUEUE_KPIS,
    kpi_column,
    sum_aggregates,
    build_aggregates,
    get_required_aggregates,
)
from ringmeter.operators.keyed import first_per_key
from ringmeter.plans import admission, workforce
from ringmeter.schemas import (
    CALL_EVENTS,
    BOOLEAN,
    INT,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from ringmeter.settings import DEFAULT_RUNS, RunSettings
from ringmeter.sources.scratch import cached
from ringmeter.sources.table import TimePartitioning, TransactionId, Table
from ringmeter.streaming import runner

_KPI_FIELDS = {
    "calls_count": LONG,
    "avg_wait_seconds": DOUBLE,
    "sla_percent": DOUBLE,
    "abandonment_rate": DOUBLE,
}
_BASE_AGGREGATES = get_required_aggregates(QUEUE_KPIS)
_MAX_TIME_RANGES = 32

QUEUE_WINDOWS = schema(
    time_window=STRING, window_start=TIMESTAMP, queue_id=STRING, **_KPI_FIELDS
)
CLOSED_INTERVALS = schema(interval_start=TIMESTAMP, queue_id=STRING, **_KPI_FIELDS)
LEADERBOARDS = schema(
    window_end=TIMESTAMP,
    position=INT,
    agent_id=STRING,
    full_name=STRING,
    calls_count=LONG,
)

_AGENT_SLOTS = schema(slot_start=TIMESTAMP, agent_id=STRING, calls_count=LONG)
_OPEN_EVENTS = schema(
    interval_start=TIMESTAMP,
    call_id=STRING,
    arrived_at=TIMESTAMP,
    event_id=LONG,
    queue=STRING,
    status=STRING,
    wait_seconds=INT,
    sla_met=BOOLEAN,
)


def _with_kpis(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.withColumns({name: kpi_column(name) for name in QUEUE_KPIS})


def _resolve_df(source: DataFrame | Table) -> DataFrame:
    """Read the latest contents of a table, or return a DataFrame unchanged."""
    return source.refresh().read() if isinstance(source, Table) else source


def _validate_window_lengths(settings: RunSettings) -> None:
    if any(length % settings.beat for length in settings.windows.values()):
        raise ValueError("a sliding window must last a whole number of beats")


def queue_windows_table(spark: SparkSession, location: str) -> Table:
    """Open the table of KPIs per window and queue, including the base aggregates used to update them."""
    table_schema = extend_schema(
        QUEUE_WINDOWS,
        **{name: LONG for name in _BASE_AGGREGATES if name not in _KPI_FIELDS},
    )
    return Table(spark, location, table_schema, TimePartitioning("window_start", DAY))


def start_queue_windows(
    calls: DataFrame,
    location: str,
    checkpoint: str,
    settings: RunSettings = DEFAULT_RUNS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain per-queue KPIs over windows that slide by the run interval, updating them for late calls."""
    _validate_window_lengths(settings)
    table = queue_windows_table(calls.sparkSession, location)
    window_starts = [
        timestamp_sequence(
            shift_timestamp("slot_start", settings.beat - length),
            "slot_start",
            settings.beat,
        )
        for length in settings.windows.values()
    ]
    starts_by_label = map_from_arrays(
        lit(list(settings.windows)), array(*window_starts)
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return _with_kpis(
            df.groupBy("time_window", "window_start", "queue_id").agg(
                *sum_aggregates(*_BASE_AGGREGATES)
            )
        )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        updates_df = (
            batch_df.groupBy(
                floor_to("ended_at", settings.beat).alias("slot_start"), "queue_id"
            )
            .agg(*build_aggregates(*_BASE_AGGREGATES))
            .select("*", explode(starts_by_label).alias("time_window", "starts"))
            .select(
                "time_window",
                explode("starts").alias("window_start"),
                "queue_id",
                *_BASE_AGGREGATES,
            )
        )
        table.merge(updates_df, merge_aggregates, txn_id)

    input_df = calls.select("ended_at", "queue_id", "status", "wait_seconds", "sla_met")
    return runner.start(input_df, process_batch, checkpoint, every)


def _get_covering_ranges(
    timestamps: list[datetime], min_gap: timedelta
) -> list[tuple[datetime, datetime]]:
    """Cover ``timestamps`` with at most ``_MAX_TIME_RANGES`` ranges, split at the largest gaps over ``min_gap``."""
    timestamps = sorted(timestamps)
    gaps = sorted(
        ((end - start, start, end) for start, end in pairwise(timestamps)), reverse=True
    )
    inner_bounds = [
        bound
        for gap, *bounds in gaps[: _MAX_TIME_RANGES - 1]
        if gap > min_gap
        for bound in bounds
    ]
    bounds = sorted([*timestamps[:1], *inner_bounds, *timestamps[-1:]])
    return list(zip(bounds[::2], bounds[1::2]))


def _in_time_ranges(
    column: str,
    time_ranges: list[tuple[datetime, datetime]],
    start_offset: timedelta,
    end_offset: timedelta,
) -> Column:
    """Build a pushdown-friendly predicate that ``column`` is in any of the ranges, after applying the offsets."""
    return reduce(
        or_,
        (
            col(column).between(start + start_offset, end + end_offset)
            for start, end in time_ranges
        ),
    )


def leaderboards_table(spark: SparkSession, location: str) -> Table:
    """Open the table of top agents by call count per window."""
    return Table(spark, location, LEADERBOARDS, TimePartitioning("window_end", DAY))


def start_leaderboards(
    calls: DataFrame,
    agents: DataFrame | Table,
    location: str,
    checkpoint: str,
    settings: RunSettings = DEFAULT_RUNS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the top ten agents over the longest window at each run interval, re-ranking windows with new calls.

    A late call can move an agent into the top ten, so counts are stored for all agents. Only the counts
    around time slots with new calls are re-read.
    """
    _validate_window_lengths(settings)
    window_length = settings.reach
    slide_interval = settings.beat
    output_table = leaderboards_table(calls.sparkSession, location)
    counts_table = Table(
        calls.sparkSession,
        f"{checkpoint}/counts",
        _AGENT_SLOTS,
        TimePartitioning("slot_start", DAY),
    )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        new_counts = workforce.calls_per_slot(batch_df, slide_interval)
        counts_table.append(new_counts, txn_id)
        slots = new_counts.select(unix_micros("slot_start")).distinct().collect()
        if not (
            time_ranges := _get_covering_ranges(
                [from_micros(row[0]) for row in slots], 2 * window_length
            )
        ):
            return
        affected_days = {
            day
            for start, end in time_ranges
            for day in range(
                counts_table.layout.period_at(start - window_length),
                counts_table.layout.period_at(end + window_length) + 1,
            )
        }
        counts_df = counts_table.read(affected_days).filter(
            _in_time_ranges("slot_start", time_ranges, -window_length, window_length)
        )
        is_affected = _in_time_ranges(
            "window_end", time_ranges, slide_interval, window_length
        )
        windowed_df = workforce.explode_sliding_windows(
            counts_df, window_length, slide_interval
        ).filter(is_affected)
        ranked_df = workforce.leaderboards(windowed_df, _resolve_df(agents))
        output_table.replace_periods(
            affected_days,
            output_table.read(affected_days)
            .filter(~is_affected)
            .unionByName(ranked_df),
            txn_id,
        )

    input_df = workforce.handled_by_agents(calls).select(
        "ended_at", "agent_id", "status"
    )
    return runner.start(input_df, process_batch, checkpoint, every)


def closed_intervals_table(spark: SparkSession, location: str) -> Table:
    """Open the table of final KPIs per interval and queue."""
    return Table(
        spark,
        f"{location}/intervals",
        CLOSED_INTERVALS,
        TimePartitioning("interval_start", DAY),
    )


def open_late_events_table(spark: SparkSession, location: str) -> Table:
    """Open the table of valid events that arrived after their interval had closed."""
    return Table(
        spark,
        f"{location}/late_events",
        CALL_EVENTS,
        TimePartitioning("arrived_at", DAY),
    )


def start_closed_intervals(
    events: DataFrame,
    agents: DataFrame | Table,
    queues: DataFrame | Table,
    location: str,
    checkpoint: str,
    interval_length: timedelta = timedelta(minutes=2),
    allowed_lateness: timedelta = timedelta(minutes=10),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish each interval's KPIs once, ``allowed_lateness`` after it ends. Events must be in arrival order.

    Intervals close by arrival time. A watermark on the end time would let one producer with a fast clock
    close them for all producers, and would make lateness depend on micro-batch boundaries.
    """
    spark = events.sparkSession
    output_table = closed_intervals_table(spark, location)
    late_events_table = open_late_events_table(spark, location)
    state_table = Table(spark, f"{checkpoint}/open_events", _OPEN_EVENTS)
    closes_at = shift_timestamp("interval_start", interval_length + allowed_lateness)

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        validated_df = admission.fill_defaults(
            admission.validate_events(
                batch_df, _resolve_df(agents), _resolve_df(queues)
            )
        )
        windowed_df = validated_df.withColumn(
            "interval_start", floor_to("ended_at", interval_length)
        )
        # The full record is needed only for late events.
        late_event = when(col("arrived_at") >= closes_at, struct(*CALL_EVENTS.names))
        with cached(
            windowed_df.select(
                *_OPEN_EVENTS.names, "is_valid", late_event.alias("late")
            )
        ) as incoming_df:
            if not (
                time_range := runner.validate_batch_time_range(
                    incoming_df, "arrived_at", checkpoint, txn_id
                )
            ):
                return
            _, latest_arrival = time_range
            late_events_table.append(
                incoming_df.filter("is_valid AND late IS NOT NULL").select("late.*"),
                txn_id,
            )
            on_time_df = incoming_df.filter("is_valid AND late IS NULL").select(
                *_OPEN_EVENTS.names
            )
            combined_df = state_table.read().unionByName(on_time_df)
            deduplicated_df = first_per_key(
                combined_df, ["call_id", "interval_start"], ["arrived_at", "event_id"]
            )
            closed_df = deduplicated_df.filter(
                closes_at <= latest_arrival
            ).withColumnRenamed("queue", "queue_id")
            aggregated_df = closed_df.groupBy("interval_start", "queue_id").agg(
                *build_aggregates(*_BASE_AGGREGATES)
            )
            output_table.append(_with_kpis(aggregated_df), txn_id)
            state_table.replace_all(
                deduplicated_df.filter(closes_at > latest_arrival), txn_id
            )

    return runner.start(events, process_batch, checkpoint, every)
