"""Queue service-level reports: interval metrics, SLA targets, breaches, peak concurrency and volume anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
)

from ringmeter.functions.clock import (
    DAY,
    HALF_HOUR,
    HOUR,
    SECOND,
    floor_to,
    shift_timestamp,
    interval_index,
    timestamp_sequence,
    utc_day,
    utc_hour_of_day,
)
from ringmeter.functions.display import sla_band
from ringmeter.functions.measures import (
    IS_HANDLED,
    kpi_column,
    kpi_columns,
    percent,
    sum_aggregates,
    build_aggregates,
)
from ringmeter.sources.scratch import materialize_checkpoint

# Bounds the window partition size: a block has at most five million distinct timestamps at any call volume.
_SWEEP_BLOCK = 5 * SECOND


def interval_report(calls: DataFrame, queues: DataFrame) -> DataFrame:
    """Compute metrics and day-to-date totals for every queue and half hour of each day with calls."""
    intervals = calls.groupBy(
        "queue_id", floor_to("ended_at", HALF_HOUR).alias("interval_start")
    )
    aggregates = build_aggregates(
        "calls_count", "handled", "abandoned", "within_sla", "wait_sum"
    )
    interval_totals = materialize_checkpoint(intervals.agg(*aggregates))
    days_with_calls = interval_totals.agg(
        collect_set(floor_to("interval_start", DAY))
    ).scalar()
    time_spine = (
        queues.select("queue_id", days_with_calls.alias("days"))
        .select("queue_id", explode("days").alias("day"))
        .withColumn(
            "interval_start",
            explode(
                timestamp_sequence(
                    "day", shift_timestamp("day", DAY - HALF_HOUR), HALF_HOUR
                )
            ),
        )
    )
    day_to_date_window = Window.partitionBy("queue_id", "day").orderBy("interval_start")
    return (
        time_spine.join(interval_totals, ["queue_id", "interval_start"], "left")
        .fillna(0)
        .withColumn("day_calls", F.sum("calls_count").over(day_to_date_window))
        .withColumn("day_within_sla", F.sum("within_sla").over(day_to_date_window))
        .select(
            "queue_id",
            "interval_start",
            "calls_count",
            "handled",
            "abandoned",
            *kpi_columns("avg_wait_seconds", "sla_percent"),
            "day_calls",
            percent("day_within_sla", "day_calls").alias("day_sla_percent"),
        )
    )


def compare_to_queue_targets(calls: DataFrame, queues: DataFrame) -> DataFrame:
    """Compare the reported service level with one recomputed from the queue's SLA threshold, per day and queue."""
    meets_target_sql = f"({IS_HANDLED} AND wait_seconds <= sla_threshold_seconds)"
    daily_counts = (
        calls.join(queues.select("queue_id", "sla_threshold_seconds"), "queue_id")
        .groupBy(utc_day("ended_at").alias("day"), "queue_id", "sla_threshold_seconds")
        .agg(
            *build_aggregates("calls_count", "within_sla"),
            expr(f"count_if(sla_met AND NOT {meets_target_sql}) AS overstated"),
            expr(f"count_if({meets_target_sql} AND NOT sla_met) AS understated"),
        )
    )
    return daily_counts.select(
        "day",
        "queue_id",
        "sla_threshold_seconds",
        "calls_count",
        kpi_column("sla_percent").alias("reported_sla_percent"),
        percent("within_sla - overstated + understated", "calls_count").alias(
            "target_sla_percent"
        ),
        "overstated",
        "understated",
    ).withColumn("target_band", sla_band("target_sla_percent"))


def breach_episodes(
    calls: DataFrame, slot: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find runs of consecutive time slots in which a queue had calls and a poor service level."""
    count_columns = ("calls_count", "abandoned", "within_sla")
    slots = calls.groupBy(
        "queue_id", floor_to("ended_at", slot).alias("slot_start")
    ).agg(*build_aggregates(*count_columns))
    breached_slots = slots.withColumn("slot_level", kpi_column("sla_percent")).filter(
        sla_band("slot_level") == "poor"
    )

    # Gaps and islands: slot index minus row number is constant across consecutive breached slots.
    row_number = F.row_number().over(
        Window.partitionBy("queue_id").orderBy("slot_start")
    )
    episodes = (
        breached_slots.withColumn(
            "episode", interval_index("slot_start", slot) - row_number
        )
        .groupBy("queue_id", "episode")
        .agg(
            F.min("slot_start").alias("episode_start"),
            shift_timestamp(F.max("slot_start"), slot).alias("episode_end"),
            count("*").cast("int").alias("slots"),
            F.min("slot_level").alias("worst_sla_percent"),
            *sum_aggregates(*count_columns),
        )
    )
    return episodes.select(
        "queue_id",
        "episode_start",
        "episode_end",
        "slots",
        "calls_count",
        "abandoned",
        *kpi_columns("sla_percent"),
        "worst_sla_percent",
    )


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute hourly peak concurrent calls per queue and overall (null ``queue_id``).

    A sweep line finds the maximum running sum independently within each block of a few seconds. Adding
    the calls already open at the start of each block then needs only one row per queue and block.
    """
    deltas = (
        calls.filter("started_at < ended_at")
        .selectExpr(
            "queue_id", "stack(2, started_at, 1, ended_at, -1) AS (instant, step)"
        )
        .withColumn("queue_id", expr("explode(array(queue_id, NULL))"))
        .groupBy("queue_id", "instant")
        .agg(expr("sum(step) AS step"), expr("count_if(step > 0) AS starts"))
        .withColumn("block", floor_to("instant", _SWEEP_BLOCK))
    )
    running_delta = F.sum("step").over(
        Window.partitionBy("block", "queue_id").orderBy("instant")
    )
    blocks = (
        deltas.withColumn("rise", running_delta)
        .groupBy("block", "queue_id")
        .agg(
            *sum_aggregates("step", "starts"),
            expr("min(if(starts > 0, struct(-rise AS fall, instant), NULL)) AS best"),
        )
    )
    open_at_block_start = F.sum("step").over(
        Window.partitionBy("queue_id").orderBy("block")
    ) - col("step")
    return (
        blocks.withColumn("peak", open_at_block_start - col("best.fall"))
        .filter("starts > 0")
        .groupBy("queue_id", floor_to("block", HOUR).alias("hour_start"))
        .agg(
            expr("sum(starts) AS calls_started"),
            expr("max(peak) AS peak_open"),
            expr("min_by(best.instant, struct(-peak, block)) AS peak_at"),
        )
    )


def volume_anomalies(calls: DataFrame, threshold: float = 5) -> DataFrame:
    """Find hours with call volume over ``threshold`` MADs above the queue's median for that hour of day.

    The median absolute deviation (MAD) has a lower bound of 1. Days without calls in that hour count as 0.
    """
    per_hour = calls.groupBy(
        "queue_id", floor_to("started_at", HOUR).alias("hour_start")
    )
    hourly_counts = materialize_checkpoint(
        per_hour.agg(*build_aggregates("calls_count", "abandoned"))
    )
    observed_hours = hourly_counts.withColumns(
        {"hour": utc_hour_of_day("hour_start"), "days": lit(1)}
    )
    total_days = hourly_counts.agg(count_distinct(utc_day("hour_start"))).scalar()
    zero_call_hours = (
        observed_hours.groupBy("queue_id", "hour")
        .count()
        .select(
            "queue_id",
            "hour",
            lit(0).alias("calls_count"),
            (total_days - col("count")).alias("days"),
        )
    )
    hour_window_sql = "OVER (PARTITION BY queue_id, hour)"
    return (
        observed_hours.unionByName(zero_call_hours, allowMissingColumns=True)
        .withColumn(
            "usual_calls", expr(f"percentile(calls_count, 0.5, days) {hour_window_sql}")
        )
        .withColumn(
            "spread",
            expr(
                f"percentile(abs(calls_count - usual_calls), 0.5, days) {hour_window_sql}"
            ),
        )
        .withColumn("score", expr("(calls_count - usual_calls) / greatest(spread, 1)"))
        .filter(isnotnull("hour_start") & (col("score") > threshold))
        .select(
            "queue_id",
            "hour_start",
            "calls_count",
            "usual_calls",
            "spread",
            "score",
            *kpi_columns("abandonment_rate"),
        )
    )
