"""Data quality audits: duplicates, reconciliation, arrival lag and consistency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr

from ringmeter.functions.clock import (
    SECOND,
    floor_to,
    to_micros,
    integer_divide,
    utc_day,
)
from ringmeter.functions.measures import IS_HANDLED, kpi_column, build_aggregates
from ringmeter.functions.rules import failed_rules
from ringmeter.operators.quantiles import nearest_rank_quantiles
from ringmeter.plans import admission
from ringmeter.schemas import EVENT_FIELDS
from ringmeter.settings import WINDOWS
from ringmeter.sources.scratch import materialize_checkpoint

# Producer conventions: the maximum wait that meets the SLA, and the expected disconnect reasons per status.
REPORTED_SLA_SECONDS = 20
EXPECTED_DISCONNECT_REASONS = {
    "completed": ("customer_hangup", "agent_hangup"),
    "abandoned": ("timeout", "customer_hangup"),
    "transferred": ("transfer",),
    "voicemail": ("voicemail",),
}


def duplicate_calls(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Return call IDs that were delivered more than once or are already stored, with their version counts.

    Versions are compared by a 128-bit fingerprint so that only narrow rows are shuffled.
    """
    # xxhash64 skips nulls, so prefix each field with a null indicator.
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in EVENT_FIELDS if name != "call_id"
    )
    fingerprint_cols = {
        f"fingerprint_{seed}": expr(f"xxhash64({seed}, {hash_inputs})")
        for seed in (0, 1)
    }
    fingerprinted = events.fillna({"call_id": ""}).withColumns(fingerprint_cols)
    per_event = fingerprinted.groupBy(
        "event_id", "arrived_at", "call_id", *fingerprint_cols
    ).count()
    per_version = per_event.groupBy("call_id", *fingerprint_cols).agg(
        expr("sum(count) AS deliveries"),
        expr("count(1) AS events"),
        expr("min(struct(arrived_at, event_id)) AS earliest"),
        expr("max(arrived_at) AS last_arrived_at"),
    )
    per_call = per_version.groupBy("call_id").agg(
        expr("sum(deliveries) AS deliveries"),
        expr("sum(events) AS events"),
        expr("count(1) AS versions"),
        expr("min(earliest).event_id AS first_event_id"),
        expr("min(earliest).arrived_at AS first_arrived_at"),
        expr("max(last_arrived_at) AS last_arrived_at"),
    )
    return _with_already_stored(per_call, calls).filter(
        "deliveries > 1 OR already_stored"
    )


def _with_already_stored(df: DataFrame, calls: DataFrame) -> DataFrame:
    stored_ids = calls.selectExpr("call_id", "true AS already_stored")
    return df.join(stored_ids, "call_id", "left").fillna({"already_stored": False})


def reconcile_events(
    events: DataFrame, calls: DataFrame, agents: DataFrame, queues: DataFrame
) -> DataFrame:
    """Count delivered rows by outcome per arrival day and queue. The five outcomes sum to ``received``."""
    validated = admission.fill_defaults(
        admission.validate_events(events, agents, queues)
    )
    group_keys = [utc_day("arrived_at").alias("day"), "queue"]
    event_keys = ["event_id", "arrived_at", "call_id", "queue"]
    distinct_events = validated.groupBy(*event_keys, "is_valid").count()
    distinct_events = materialize_checkpoint(
        _with_already_stored(distinct_events, calls)
    )

    counts = distinct_events.groupBy(*group_keys).agg(
        expr("sum(count) AS received"),
        expr("sum(count - 1) AS reread"),
        expr("count_if(NOT is_valid) AS rejected"),
        expr("count_if(is_valid AND already_stored) AS already_stored"),
    )
    candidates = distinct_events.filter("is_valid AND NOT already_stored").select(
        *event_keys
    )
    inserted = (
        admission.deduplicate_by_call_id(candidates)
        .groupBy(*group_keys)
        .agg(count("*").alias("inserted"))
    )
    return (
        counts.join(inserted, ["day", "queue"], "left")
        .fillna({"inserted": 0})
        .selectExpr(
            *counts.columns,
            "received - reread - rejected - already_stored - inserted AS duplicate",
            "inserted",
        )
    )


def inconsistent_calls(calls: DataFrame) -> DataFrame:
    """Check that each stored call's flags, times and fields agree, and return one row per call and failed rule."""
    is_expected_reason = " OR ".join(
        f"(status = '{status}' AND disconnect_reason <=> '{reason}')"
        for status, reasons in EXPECTED_DISCONNECT_REASONS.items()
        for reason in reasons
    )

    def offset_from_start(seconds: str) -> str:
        return f"timestamp_micros(unix_micros(started_at) + ({seconds}) * {to_micros(SECOND)}L)"

    rules = {
        "sla_flag": f"sla_met != ({IS_HANDLED} AND wait_seconds <= {REPORTED_SLA_SECONDS})",
        "duration": f"ended_at != {offset_from_start('bigint(wait_seconds) + talk_seconds + wrap_up_seconds')}",
        "answer_time": f"NOT answered_at <=> if({IS_HANDLED}, {offset_from_start('wait_seconds')}, NULL)",
        "unanswered_work": f"""NOT {IS_HANDLED} AND (agent_id IS NOT NULL OR skill_used IS NOT NULL
            OR talk_seconds != 0 OR hold_seconds != 0 OR wrap_up_seconds != 0)""",
        "misplaced_field": f"""
            (status != 'completed' AND (customer_rating IS NOT NULL OR is_first_call_resolution))
            OR (NOT {IS_HANDLED} AND sentiment_score IS NOT NULL)
            OR (status != 'transferred' AND transfer_count > 0)
            OR (call_type != 'inbound' AND ivr_path IS NOT NULL)""",
        "disconnect_reason": f"NOT ({is_expected_reason})",
    }
    return calls.select(
        "call_id", explode(failed_rules(rules)).alias("rule"), "queue_id"
    )


def live_versus_history(
    events: DataFrame,
    agents: DataFrame,
    queues: DataFrame,
    slot: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compare KPIs per time slot: all events by arrival time versus valid, deduplicated calls by end time."""

    def aggregate_by_slot(df: DataFrame, time_col: str, prefix: str) -> DataFrame:
        counts = df.groupBy(floor_to(time_col, slot).alias("slot_start")).agg(
            *build_aggregates("calls_count", "within_sla", "abandoned")
        )
        rates = [
            kpi_column(name).alias(f"{prefix}_{name}")
            for name in ("sla_percent", "abandonment_rate")
        ]
        return counts.select(
            "slot_start", col("calls_count").alias(f"{prefix}_calls"), *rates
        )

    valid_events = admission.filter_valid_events(
        admission.validate_events(events, agents, queues)
    )
    deduped = admission.deduplicate_by_call_id(
        valid_events.select(
            "call_id", "arrived_at", "event_id", "ended_at", "sla_met", "status"
        )
    )
    live = aggregate_by_slot(events, "arrived_at", "live")
    history = aggregate_by_slot(deduped, "ended_at", "history")
    joined = live.join(history, "slot_start", "full").fillna(0)
    return joined.selectExpr(
        "slot_start",
        "live_calls",
        "history_calls",
        "live_sla_percent",
        "history_sla_percent",
        "live_abandonment_rate",
        "history_abandonment_rate",
        "live_sla_percent - history_sla_percent AS sla_gap",
    )


def arrival_lags(events: DataFrame) -> DataFrame:
    """Summarize the lag from call end to arrival for distinct events, per arrival day and queue."""
    keys = ["day", "queue"]
    lags = events.filter("ended_at IS NOT NULL").select(
        utc_day("arrived_at").alias("day"),
        expr("coalesce(queue, '') AS queue"),
        expr("unix_micros(arrived_at) - unix_micros(ended_at) AS value"),
        "event_id",
    )
    histogram = lags.distinct().groupBy(*keys, "value").count()
    count_conditions = {"events": "true", "ahead": "value < 0"}
    count_conditions |= {
        f"over_{label}": f"value > {to_micros(duration)}"
        for label, duration in WINDOWS.items()
    }
    counts = [
        expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in count_conditions.items()
    ]
    percentiles = {"median": 50, "p99": 99, "max": 100}
    quantiles = nearest_rank_quantiles(
        histogram, keys, integer_divide("value", to_micros(SECOND)), percentiles, counts
    )
    lag_seconds_exprs = [
        f"{name} / {to_micros(SECOND)} AS {name}_lag_seconds" for name in percentiles
    ]
    return quantiles.selectExpr(*keys, *count_conditions, *lag_seconds_exprs)
