"""Metric runs: KPIs over trailing windows, as rows of ``schemas.METRIC_RUNS``.

For each window, a run has ten overall KPIs (0 when the window is empty) and four KPIs for each queue
with calls. Its longest window also has ``status_<status>`` and ``agent_calls_<agent id>`` counts.

Single runs, scheduled runs and backfills differ only in which run times include a call. All three scan the
calls once, pre-aggregate those that belong to the same runs, and fan the partial aggregates out to those runs.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ringmeter.functions.clock import (
    DAY,
    ceil_to,
    floor_to,
    shift_timestamp,
    interval_index,
    timestamp_sequence,
)
from ringmeter.functions.measures import (
    IS_HANDLED,
    OVERALL_KPIS,
    QUEUE_KPIS,
    kpi_column,
    build_aggregates,
    get_required_aggregates,
)
from ringmeter.operators.spread import filled_tasks
from ringmeter.settings import DEFAULT_RUNS, RunSettings

STATUS_PREFIX = "status_"
AGENT_PREFIX = "agent_calls_"

# The call columns required to compute a run.
CALL_COLUMNS = (
    "agent_id",
    "queue_id",
    "ended_at",
    "status",
    "wait_seconds",
    "talk_seconds",
    "hold_seconds",
    "wrap_up_seconds",
    "is_first_call_resolution",
    "customer_rating",
    "sentiment_score",
    "sla_met",
    "created_at",
)

# An aggregate's subject is a queue, a status, an agent, or null for overall totals. Its scope identifies the
# grouping set, encoded like SQL's grouping_id(queue_id, status, agent_id).
_QUEUE = 0b011
_STATUS = 0b101
_AGENT = 0b110
_OVERALL = 0b111
_SUBJECT_BY_SCOPE = {
    _QUEUE: "queue_id",
    _STATUS: "status",
    _AGENT: "agent_id",
    _OVERALL: "NULL",
}
_SUBJECT_KEYS = ("scope", "subject")
_BASE_AGGREGATES = get_required_aggregates(OVERALL_KPIS)


def run_at(
    calls: DataFrame, run_time: datetime, settings: RunSettings = DEFAULT_RUNS
) -> DataFrame:
    """Compute the run at ``run_time``. Windows have no upper bound, so calls future-dated by clock skew count."""

    def get_last_run_time(window: timedelta) -> Column:
        return when(col("ended_at") >= run_time - window, run_time)

    recent_calls = calls.filter(col("ended_at") >= run_time - settings.reach)
    partials = _pre_aggregate(recent_calls, lit(run_time), get_last_run_time, settings)
    return _to_metric_rows(
        _aggregate_per_window(
            _with_empty_runs(partials, run_time, run_time).repartition(*_SUBJECT_KEYS),
            settings,
        )
    )


def compute_scheduled_runs(
    calls: DataFrame,
    start: datetime,
    end: datetime,
    settings: RunSettings = DEFAULT_RUNS,
) -> DataFrame:
    """Compute the scheduled runs from ``start`` through ``end``, each using only calls stored by its run time."""

    def get_last_run_time(window: timedelta) -> Column:
        return least(
            floor_to(shift_timestamp("ended_at", window), settings.beat), lit(end)
        )

    first_run_time = greatest(ceil_to("created_at", settings.beat), lit(start))
    recent_calls = calls.filter(
        (col("ended_at") >= start - settings.reach) & (col("created_at") <= end)
    )
    partials = _pre_aggregate(recent_calls, first_run_time, get_last_run_time, settings)
    by_subject = _with_empty_runs(partials, start, end).repartition(
        _estimate_fanout_partitions(calls, settings), *_SUBJECT_KEYS
    )
    return _to_metric_rows(_aggregate_per_window(by_subject, settings))


def compute_backfill_runs(
    calls: DataFrame, settings: RunSettings = DEFAULT_RUNS
) -> DataFrame:
    """Backfill every run that has calls, assigning calls by end time regardless of how late they were stored.

    Each partition holds consecutive UTC days or part of one, so runs can be written by day without a shuffle.
    """

    def get_last_run_time(window: timedelta) -> Column:
        return floor_to(shift_timestamp("ended_at", window), settings.beat)

    partials = _pre_aggregate(
        calls, ceil_to("ended_at", settings.beat), get_last_run_time, settings
    )
    # A partial aggregate that spans midnight is copied to both days, and each day keeps only its own runs.
    days = sequence(
        interval_index("first_beat", DAY),
        interval_index(_offset_from_first_beat("longest_span"), DAY),
    )
    num_partitions = _estimate_fanout_partitions(calls, settings)
    by_day = partials.withColumn("day", explode(days)).repartitionByRange(
        num_partitions, "day", *_SUBJECT_KEYS
    )
    window_totals = _aggregate_per_window(by_day, settings, "day")
    return _to_metric_rows(
        window_totals.filter(col("day") == interval_index("calculated_at", DAY))
    )


def _pre_aggregate(
    calls: DataFrame,
    first_run_time: Column,
    get_last_run_time: Callable[[timedelta], Column],
    settings: RunSettings,
) -> DataFrame:
    """Pre-aggregate calls, overall and per subject, by first run time and each window's last run time.

    The output can have as many rows as there are calls, so each populates only the aggregates its scope reports.
    Last run times are encoded as ``spans``, microsecond offsets from the first, which repeat and compress well.
    """
    last_run_times = {
        f"last_beat_{i}": get_last_run_time(window)
        for i, window in enumerate(settings.windows.values())
    }
    spans = array(
        *[unix_micros(name) - unix_micros("first_beat") for name in last_run_times]
    )
    stack_args = ", ".join(
        f"{scope}L, {column}" for scope, column in _SUBJECT_BY_SCOPE.items()
    )
    queue_aggs = [
        name for name in get_required_aggregates(QUEUE_KPIS) if name != "calls_count"
    ]
    overall_only_aggs = [
        name for name in _BASE_AGGREGATES if name not in ("calls_count", *queue_aggs)
    ]
    return (
        calls.drop(*_SUBJECT_KEYS)
        .withColumns({"first_beat": first_run_time, **last_run_times})
        .selectExpr(
            "*", f"stack({len(_SUBJECT_BY_SCOPE)}, {stack_args}) AS (scope, subject)"
        )
        .filter(f"scope != {_AGENT} OR (subject IS NOT NULL AND {IS_HANDLED})")
        .groupBy("first_beat", *last_run_times, *_SUBJECT_KEYS)
        .agg(
            *build_aggregates("calls_count"),
            *build_aggregates(*queue_aggs, of=f"scope IN ({_OVERALL}, {_QUEUE})"),
            *build_aggregates(*overall_only_aggs, of=f"scope = {_OVERALL}"),
        )
        .withColumns({"spans": spans, "longest_span": array_max(spans)})
    )


def _offset_from_first_beat(offset_sql: str) -> Column:
    return timestamp_micros(unix_micros("first_beat") + expr(offset_sql))


def _with_empty_runs(partials: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Add an overall placeholder row so that runs from ``start`` through ``end`` exist even without calls."""
    placeholder = partials.sparkSession.range(1, numPartitions=1).select(
        lit(_OVERALL).alias("scope"),
        lit(start).alias("first_beat"),
        (unix_micros(lit(end)) - unix_micros(lit(start))).alias("longest_span"),
    )
    return partials.unionByName(placeholder, allowMissingColumns=True)


def _estimate_fanout_partitions(calls: DataFrame, settings: RunSettings) -> int:
    """Estimate the partition count as the input task count times the maximum (run, window) pairs per call.

    By default, Spark would size partitions from the shuffled partial aggregates, which grow greatly once exploded.
    """
    return filled_tasks(calls) * sum(
        window // settings.beat + 1 for window in settings.windows.values()
    )


def _aggregate_per_window(
    partials: DataFrame, settings: RunSettings, *extra_keys: str
) -> DataFrame:
    """Sum the partial aggregates per run time, window, subject and ``extra_keys``.

    Overall rows outside a window are retained but not summed, so that empty windows yield zeros.
    A subject has only a few partial aggregates per run, regardless of call volume. Partition the input by
    subject and ``extra_keys`` so that the exploded rows are summed without another shuffle.
    """
    is_reported = col("scope").isin(_OVERALL, _QUEUE) | (
        col("time_window") == settings.detail_window
    )
    run_times = timestamp_sequence(
        "first_beat", _offset_from_first_beat("longest_span"), settings.beat
    )
    return (
        partials.select(
            "*",
            posexplode(lit(list(settings.windows))).alias(
                "window_index", "time_window"
            ),
        )
        .filter(is_reported)
        .withColumn("calculated_at", explode(run_times))
        .withColumn(
            "counts",
            col("calculated_at") <= _offset_from_first_beat("spans[window_index]"),
        )
        .filter(f"counts OR scope = {_OVERALL}")
        .groupBy("calculated_at", "time_window", *_SUBJECT_KEYS, *extra_keys)
        .agg(
            *[
                expr(f"sum({name}) FILTER (WHERE counts) AS {name}")
                for name in _BASE_AGGREGATES
            ]
        )
    )


def _to_metric_rows(window_totals: DataFrame) -> DataFrame:
    def build_metric(name: Column, value: Column) -> Column:
        return struct(name.alias("name"), value.cast("double").alias("value"))

    kpis = {name: build_metric(lit(name), kpi_column(name)) for name in OVERALL_KPIS}
    metrics_by_scope = {
        _OVERALL: kpis.values(),
        _QUEUE: [kpis[name] for name in QUEUE_KPIS],
        _STATUS: [
            build_metric(concat(lit(STATUS_PREFIX), "subject"), col("calls_count"))
        ],
        _AGENT: [
            build_metric(concat(lit(AGENT_PREFIX), "subject"), col("calls_count"))
        ],
    }
    row_metrics = coalesce(
        *[
            when(col("scope") == scope, array(*metrics))
            for scope, metrics in metrics_by_scope.items()
        ]
    )
    queue_id = expr(f"if(scope = {_QUEUE}, subject, NULL) AS queue_id")
    return window_totals.select(
        "calculated_at", "time_window", queue_id, inline(row_metrics)
    )
