"""Agent occupancy, work sessions and overlapping calls, derived from each call's answer-to-end interval.

A shared login or a bot can be a hot key, so these plans avoid sorting all of an agent's calls in one task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    unix_micros,
)

from ringmeter.functions.clock import (
    HALF_HOUR,
    HOUR,
    MICROSECOND,
    SECOND,
    floor_to,
    to_micros,
    seconds_between,
    shift_timestamp,
    interval_index,
    timestamp_sequence,
)
from ringmeter.functions.measures import percent, sum_aggregates, build_aggregates
from ringmeter.operators.hot_keys import with_skew_aware_running_aggregates
from ringmeter.operators.scan import RunningAggregate
from ringmeter.plans.workforce import handled_by_agents


def _conversations(calls: DataFrame, *extra_cols: str) -> DataFrame:
    answered_calls = handled_by_agents(calls).filter("answered_at < ended_at")
    return answered_calls.select(
        "agent_id", "answered_at", "call_id", "ended_at", *extra_cols
    )


def _with_busy_until(conversations: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add ``busy_until``, the latest end time of the agent's earlier conversations; null for their first."""
    aggregates = {"busy_until": RunningAggregate("max", "ended_at", "before")}
    return with_skew_aware_running_aggregates(
        conversations, "agent_id", ["answered_at", *tie_breakers], aggregates
    )


def hourly_occupancy(calls: DataFrame) -> DataFrame:
    """Return the time spent on calls per agent and hour, without double-counting overlaps."""
    hours = timestamp_sequence(
        floor_to("answered_at", HOUR), shift_timestamp("ended_at", -MICROSECOND), HOUR
    )
    start = greatest("answered_at", "busy_until", "hour_start")
    end = least("ended_at", shift_timestamp("hour_start", HOUR))
    busy_micros = greatest(unix_micros(end) - unix_micros(start), lit(0))
    return (
        _with_busy_until(_conversations(calls))
        .withColumn("hour_start", explode(hours))
        .groupBy("agent_id", "hour_start")
        .agg(
            *build_aggregates("calls_count"),
            (F.sum(busy_micros) / to_micros(SECOND)).alias("busy_seconds"),
        )
        .withColumn("occupancy_percent", percent("busy_seconds", str(HOUR // SECOND)))
    )


def work_sessions(calls: DataFrame, max_gap: timedelta = HALF_HOUR) -> DataFrame:
    """Sessionize each agent's calls, starting a new session after an idle gap longer than ``max_gap``."""
    # Break ties by queue so that a retried task marks the same partial aggregate as the session start.
    gaps = _with_busy_until(
        _conversations(calls, "queue_id", "talk_seconds"), "queue_id"
    ).withColumns(
        {
            "continues": col("answered_at") <= shift_timestamp("busy_until", max_gap),
            "idle": seconds_between("busy_until", "answered_at"),
        }
    )
    # Calls answered in the same max_gap slot share a session, so pre-aggregate them before assigning sessions.
    slot = interval_index("answered_at", max_gap).alias("slot")
    partials = gaps.groupBy("agent_id", slot, "queue_id").agg(
        expr("min(if(continues, NULL, answered_at)) AS opened_at"),
        expr("max(ended_at) AS ended_at"),
        expr("max(if(continues, idle, 0)) AS idle"),
        *build_aggregates("calls_count", "talk_sum"),
    )
    session_start = F.max("opened_at").over(
        Window.partitionBy("agent_id").orderBy("slot")
    )
    return (
        partials.withColumn("session_start", session_start)
        .groupBy("agent_id", "session_start")
        .agg(
            F.max("ended_at").alias("session_end"),
            *sum_aggregates("calls_count"),
            count_distinct("queue_id").alias("queues"),
            F.sum("talk_sum").alias("talk_seconds"),
            F.max("idle").alias("longest_idle_seconds"),
        )
    )


def overlapping_calls(calls: DataFrame) -> DataFrame:
    """Return calls answered while the agent had others open, with their count and the overlap with the last to end.

    Uses a sweep line over answer (+1) and end (-1) events, with ends first on ties, to avoid a self-join.
    """
    sweep_events = _conversations(calls).selectExpr(
        "agent_id",
        """stack(2, answered_at, 1, call_id, ended_at,
                    ended_at, -1, NULL, NULL) AS (instant, step, call_id, ended_at)""",
    )
    latest_end_key = (
        "if(step > 0, struct(-unix_micros(ended_at) AS minus_end, call_id), NULL)"
    )
    aggregates = {
        "open_calls": RunningAggregate("sum", "step", "before"),
        "other": RunningAggregate("min", latest_end_key, "before"),
    }
    scanned = with_skew_aware_running_aggregates(
        sweep_events, "agent_id", ["instant", "step", "call_id"], aggregates
    )
    overlap_end = least("ended_at", expr("timestamp_micros(-other.minus_end)"))
    return scanned.filter("step > 0 AND open_calls > 0").select(
        "call_id",
        "agent_id",
        "open_calls",
        col("other.call_id").alias("other_call_id"),
        seconds_between("instant", overlap_end).alias("overlap_seconds"),
    )
