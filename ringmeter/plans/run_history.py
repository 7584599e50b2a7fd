"""Metric run history: consistency checks, run-over-run deltas, read replay and missed calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from ringmeter.functions.clock import (
    ceil_to,
    floor_to,
    to_micros,
    integer_divide,
    seconds_between,
    shift_timestamp,
    timestamp_sequence,
    utc_day,
)
from ringmeter.functions.measures import OVERALL_KPIS, QUEUE_KPIS
from ringmeter.functions.rules import failed_rules, null_or_not_in
from ringmeter.plans.metrics import AGENT_PREFIX, STATUS_PREFIX
from ringmeter.plans.serving import IS_RUN_MARKER, zero_metrics
from ringmeter.settings import DEFAULT_RUNS, WINDOWS

_RUN_INTERVAL = DEFAULT_RUNS.beat
_RUN_KEYS = ["time_window", "calculated_at"]


def _runs_with_neighbours(metrics: DataFrame) -> DataFrame:
    """Return one row per window and run, with the previous and next run times.

    The number of runs scales with the time range rather than with call volume.
    """
    window_spec = Window.partitionBy("time_window").orderBy("calculated_at")
    return (
        metrics.filter(IS_RUN_MARKER)
        .select(*_RUN_KEYS)
        .distinct()
        .withColumns(
            {
                "previous_run_at": lag("calculated_at").over(window_spec),
                "next_run_at": lead("calculated_at").over(window_spec),
            }
        )
    )


def _deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate each run's metrics, keeping the last written value and the row count as ``copies``."""
    per_metric = metrics.groupBy(*_RUN_KEYS, "queue_id", "name")
    return per_metric.agg(
        max_by("value", struct("id", "value")).alias("value"),
        count("*").alias("copies"),
    )


def audit_runs(metrics: DataFrame) -> DataFrame:
    """Return the call totals from each breakdown and the failed consistency checks, per run and window.

    Every run is checked against all expected windows, so a missing window also gets a row. A run computed from
    a consistent snapshot of the calls and fully written has no findings, unless no handled call has an agent ID.
    """
    is_overall = isnull("queue_id")
    name = col("name")
    value = col("value")
    subtotal_filters = {
        "queue_calls": ~is_overall & (name == "calls_count"),
        "status_calls": is_overall & name.startswith(STATUS_PREFIX),
        "agent_calls": is_overall & name.startswith(AGENT_PREFIX),
        "handled_calls": is_overall
        & name.isin(f"{STATUS_PREFIX}completed", f"{STATUS_PREFIX}transferred"),
    }
    is_kpi = when(is_overall, name.isin(*OVERALL_KPIS)).otherwise(
        name.isin(*QUEUE_KPIS)
    )
    is_detail = (col("time_window") == DEFAULT_RUNS.detail_window) & (
        subtotal_filters["status_calls"] | subtotal_filters["agent_calls"]
    )
    per_subject = (
        _deduplicate_metrics(metrics)
        .groupBy(*_RUN_KEYS, "queue_id")
        .agg(
            F.max(when(expr(IS_RUN_MARKER), value)).alias("calls_count"),
            *[
                F.sum(when(condition, value)).alias(subtotal)
                for subtotal, condition in subtotal_filters.items()
            ],
            count_if(is_kpi & value.isNotNull()).alias("kpis"),
            count_if(~(is_kpi | is_detail).eqNullSafe(True)).alias("strangers"),
            F.max("copies").alias("copies"),
        )
    )
    # Emit each row plus an empty placeholder per expected window, so that a run's missing windows appear too.
    window_entries = array(
        struct("time_window", struct(*per_subject.columns[2:]).alias("found")),
        *(
            struct(lit(label).alias("time_window"), lit(None).alias("found"))
            for label in WINDOWS
        ),
    )
    with_placeholders = per_subject.select(
        "calculated_at", inline(window_entries)
    ).select(*_RUN_KEYS, "found.*")
    totals = with_placeholders.groupBy("calculated_at", "time_window").agg(
        F.max("calls_count").alias("calls_count"),
        *[
            expr(f"coalesce(sum({subtotal}), 0) AS {subtotal}")
            for subtotal in subtotal_filters
        ],
        expr("coalesce(max(kpis) FILTER (WHERE queue_id IS NULL), 0) AS kpis"),
        expr("min(kpis) FILTER (WHERE queue_id IS NOT NULL) AS queue_kpis"),
        F.sum("strangers").alias("strangers"),
        F.max("copies").alias("copies"),
    )
    rules = {
        "missing_window": "copies IS NULL",
        "unknown_window": null_or_not_in("time_window", WINDOWS),
        "missing_kpi": f"copies > 0 AND kpis < {len(OVERALL_KPIS)}",
        "missing_queue_kpi": f"queue_kpis < {len(QUEUE_KPIS)}",
        "missing_agents": "handled_calls > 0 AND agent_calls = 0",
        "unknown_name": "strangers > 0",
        "repeated_name": "copies > 1",
        "queues_differ": "queue_calls != calls_count",
        "statuses_differ": f"time_window = '{DEFAULT_RUNS.detail_window}' AND status_calls != calls_count",
        "agents_exceed_handled": "agent_calls > handled_calls",
    }
    return totals.select(*totals.columns[:6], failed_rules(rules).alias("findings"))


def run_deltas(metrics: DataFrame) -> DataFrame:
    """Compare each metric with its value in the previous run, and count the scheduled runs missed in between."""
    run_metrics = _deduplicate_metrics(metrics).join(
        _runs_with_neighbours(metrics), _RUN_KEYS
    )
    window_spec = Window.partitionBy("time_window", "queue_id", "name").orderBy(
        "calculated_at"
    )
    was_in_previous_run = lag("calculated_at").over(window_spec) == col(
        "previous_run_at"
    )
    previous_value = when(was_in_previous_run, lag("value").over(window_spec))
    with_previous = run_metrics.withColumn("previous_value", previous_value)

    gap_micros = unix_micros("calculated_at") - unix_micros("previous_run_at")
    elapsed_intervals = integer_divide(
        gap_micros + to_micros(_RUN_INTERVAL / 2), to_micros(_RUN_INTERVAL)
    )
    return with_previous.select(
        "calculated_at",
        "time_window",
        "queue_id",
        "name",
        "value",
        "previous_run_at",
        "previous_value",
        expr("value - previous_value AS value_change"),
        when(elapsed_intervals == 0, 0)
        .otherwise(elapsed_intervals - 1)
        .alias("missed_runs"),
    )


def replay_reads(metrics: DataFrame) -> DataFrame:
    """Replay the overall KPIs served at each run interval, with their age.

    The series starts with the zero defaults served before the first run.
    """
    overall_kpis = metrics.filter(isnull("queue_id") & col("name").isin(*OVERALL_KPIS))
    served_kpis = overall_kpis.filter(col("time_window").isin(*WINDOWS))
    run_markers = served_kpis.filter(IS_RUN_MARKER)
    final_read = run_markers.agg(
        ceil_to(F.max("calculated_at"), _RUN_INTERVAL)
    ).scalar()
    served_runs = _runs_with_neighbours(served_kpis).withColumn(
        "last_read", coalesce(_previous_read_time("next_run_at"), final_read)
    )
    read_times = timestamp_sequence(
        ceil_to("calculated_at", _RUN_INTERVAL), "last_read", _RUN_INTERVAL
    )
    reads = served_runs.select(*_RUN_KEYS, explode(read_times).alias("read_at"))
    kpi_values = _deduplicate_metrics(served_kpis).drop("queue_id", "copies")
    run_reads = kpi_values.join(reads, _RUN_KEYS).withColumn("is_default", lit(False))

    first_read = run_markers.agg(
        _previous_read_time(F.min("calculated_at")).alias("read_at")
    ).dropna()
    default_reads = zero_metrics(first_read).selectExpr(
        "*", "read_at AS calculated_at", "true AS is_default"
    )
    return run_reads.unionByName(default_reads).select(
        "read_at",
        "time_window",
        "name",
        "value",
        "calculated_at",
        seconds_between("calculated_at", "read_at").alias("age_seconds"),
        "is_default",
    )


def _previous_read_time(timestamp: Column | str) -> Column:
    return shift_timestamp(ceil_to(timestamp, _RUN_INTERVAL), -_RUN_INTERVAL)


def calls_missed_by_runs(calls: DataFrame) -> DataFrame:
    """Count the calls missed by all scheduled runs and those included in more than one, per day and queue.

    A call is included from the first run at or after ``created_at`` to the last whose window covers ``ended_at``.
    """
    first_run_time = ceil_to("created_at", _RUN_INTERVAL)
    last_run_times = {
        label: floor_to(shift_timestamp("ended_at", window), _RUN_INTERVAL)
        for label, window in WINDOWS.items()
    }
    return (
        calls.filter("created_at IS NOT NULL")
        .groupBy(utc_day("ended_at").alias("day"), "queue_id")
        .agg(
            count("*").alias("calls_count"),
            count_if(first_run_time > last_run_times["2m"]).alias("missed_2m"),
            count_if(first_run_time > last_run_times["10m"]).alias("missed_10m"),
            count_if(first_run_time < last_run_times["2m"]).alias("repeated_2m"),
        )
    )
