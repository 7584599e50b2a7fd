"""Following customers from call to call by their number: repeats, recoveries, transfers and sessions.

Numbers compare exactly and withheld ones match nothing. A switchboard counts like any other number: the
as-of joins used here neither pair up its calls nor sort them in one task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, when, xxhash64

from ringmeter.functions.clock import (
    DAY,
    HALF_HOUR,
    MICROSECOND,
    seconds_between,
    shift_timestamp,
    interval_index,
    utc_day,
)
from ringmeter.functions.measures import (
    IS_HANDLED,
    HAS_PHONE_NUMBER,
    IS_INBOUND,
    IS_UNANSWERED,
    percent,
    sum_aggregates,
)
from ringmeter.operators.asof import anti_join_within, asof_join_forward
from ringmeter.operators.graphs import resolve_chains
from ringmeter.operators.hot_keys import has_frequent_key

MAX_TRANSFER_GAP = timedelta(minutes=10)


def _with_next_call(
    rows: DataFrame,
    candidates: DataFrame,
    after: Sequence[str],
    within: timedelta,
    tie_break: str = "call_id",
) -> DataFrame:
    """Add ``later``: the number's first candidate past ``after``, if ``within`` of the row's end."""
    matched = asof_join_forward(
        rows,
        candidates.filter(HAS_PHONE_NUMBER),
        "customer_phone",
        after,
        ["started_at", tie_break],
        "later",
    )
    in_time = col("later.started_at") <= shift_timestamp("ended_at", within)
    return matched.withColumn("later", when(in_time, col("later")))


def observed_resolution(calls: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Per day and queue, the completed calls claimed as resolved against those whose caller rang again."""
    # An inbound call that "starts" after its end could find itself. Such a call is tagged with its id, and
    # looks a second time from its own place among the inbound calls. The tag 'z' sorts after all others.
    tagged = calls.withColumn(
        "tag", expr(f"if({IS_INBOUND} AND started_at > ended_at, '#' || call_id, '')")
    )
    looks = (
        tagged.filter(f"status = 'completed' AND {HAS_PHONE_NUMBER}")
        .selectExpr(
            "customer_phone",
            "queue_id",
            "ended_at",
            "is_first_call_resolution",
            "tag",
            "stack(2, ended_at, 'z', started_at, tag) AS (after_time, after_tag)",
        )
        .filter("after_tag != ''")
    )
    inbound = tagged.filter(IS_INBOUND).select("customer_phone", "started_at", "tag")
    found = (
        _with_next_call(
            looks, inbound, ["after_time", "after_tag"], within, tie_break="tag"
        )
        .groupBy(
            utc_day("ended_at").alias("day"),
            "queue_id",
            "is_first_call_resolution",
            "tag",
        )
        .agg(
            expr("count_if(after_tag = 'z') AS judged"),
            expr(
                "count_if(later IS NOT NULL AND (tag = '' OR later.tag != tag)) AS hits"
            ),
        )
    )
    counts = found.groupBy("day", "queue_id").agg(
        expr("sum(judged) AS completed"),
        expr("sum(if(is_first_call_resolution, judged, 0)) AS claimed"),
        expr("sum(least(hits, judged)) AS repeated"),
        expr(
            "sum(if(is_first_call_resolution, least(hits, judged), 0)) AS claimed_but_repeated"
        ),
    )
    return counts.withColumns(
        {
            "reported_fcr_rate": percent("claimed", "completed"),
            "observed_fcr_rate": percent("completed - repeated", "completed"),
        }
    )


def missed_call_recoveries(calls: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Each abandoned or voicemail call with the next conversation with its caller, if there was one."""
    missed = calls.filter(IS_UNANSWERED).select(
        "call_id", "queue_id", "status", "customer_phone", "ended_at"
    )
    conversations = calls.filter(IS_HANDLED).selectExpr(
        "customer_phone", "started_at", "call_id", f"{IS_INBOUND} AS inbound"
    )
    outcome = f"""CASE WHEN ({HAS_PHONE_NUMBER}) IS NOT TRUE THEN 'no_number' WHEN later IS NULL THEN 'lost'
                       WHEN later.inbound THEN 'redialled' ELSE 'called_back' END AS outcome"""
    return _with_next_call(missed, conversations, ["ended_at"], within).select(
        "call_id",
        "queue_id",
        "status",
        expr(outcome),
        col("later.call_id").alias("recovery_call_id"),
        seconds_between("ended_at", "later.started_at").alias("recovery_seconds"),
    )


def _transfers_with_next_leg(calls: DataFrame, within: timedelta) -> DataFrame:
    """The next leg starts after the transferred call's start, and at or after its end."""
    shared = ["customer_phone", "call_id", "queue_id", "status", "wait_seconds"]
    too_early = greatest("started_at", shift_timestamp("ended_at", -MICROSECOND)).alias(
        "too_early"
    )
    transfers = calls.filter("status = 'transferred'").select(
        *shared, "ended_at", too_early
    )
    return _with_next_call(
        transfers, calls.select(*shared, "started_at"), ["too_early"], within
    )


def transfer_flows(calls: DataFrame, within: timedelta = MAX_TRANSFER_GAP) -> DataFrame:
    """Transfers per pair of queues and how their next leg fared; ``to_queue`` is null where none followed."""
    flows = (
        _transfers_with_next_leg(calls, within)
        .groupBy(
            col("queue_id").alias("from_queue"), col("later.queue_id").alias("to_queue")
        )
        .agg(
            expr("count(1) AS transfers"),
            expr("avg(later.wait_seconds) AS avg_next_wait_seconds"),
            expr("count_if(later.status = 'abandoned') AS next_abandoned"),
        )
    )
    share = percent("transfers", "sum(transfers) OVER (PARTITION BY from_queue)").alias(
        "share_percent"
    )
    return flows.select(
        "from_queue",
        "to_queue",
        "transfers",
        share,
        "avg_next_wait_seconds",
        "next_abandoned",
    )


def transfer_outcomes(
    calls: DataFrame, within: timedelta = MAX_TRANSFER_GAP
) -> DataFrame:
    """Each transferred call followed through all its later legs, to the last one and the total wait."""
    first_hops = _transfers_with_next_leg(calls, within).selectExpr(
        "call_id",
        "queue_id",
        "if(later.status = 'transferred', later.call_id, NULL) AS onward",
        """if(later IS NULL, struct(call_id, queue_id, status),
              struct(later.call_id, later.queue_id, later.status)) AS last_leg""",
        "wait_seconds",
        "if(later IS NULL, 0, 1) AS later_legs",
        "bigint(coalesce(later.wait_seconds, 0)) AS later_wait",
        "array_compact(array(later.queue_id)) AS later_queues",
    )
    chains = resolve_chains(
        first_hops,
        "call_id",
        {
            "queue_id": "queue_id",
            "wait_seconds": "wait_seconds",
            "last_leg": "rest.last_leg",
            "later_legs": "later_legs + rest.later_legs",
            "later_wait": "later_wait + rest.later_wait",
            "later_queues": "array_union(later_queues, rest.later_queues)",
        },
    )
    return chains.selectExpr(
        "call_id",
        "last_leg.call_id AS final_call_id",
        "last_leg.queue_id AS final_queue_id",
        "last_leg.status AS final_status",
        "1 + later_legs AS legs",
        "wait_seconds + later_wait AS total_wait_seconds",
        "array_contains(later_queues, queue_id) AS bounced_back",
    )


def _session_aggregates() -> list[Column]:
    last = "max(struct(last_ended_at, last_call_id, last_status))"
    return [
        F.min("first_ended_at").alias("first_ended_at"),
        *sum_aggregates("calls_count", "abandoned", "wait_seconds"),
        *[
            expr(f"{last}.{name} AS {name}")
            for name in ("last_ended_at", "last_call_id", "last_status")
        ],
    ]


def build_partial_sessions(calls: DataFrame, gap: timedelta = HALF_HOUR) -> DataFrame:
    """The calls as pieces of sessions, of which no number has too many for one task.

    A frequent number's calls are summed per slot as long as ``gap``, within which no session can break.
    All others stay single: they seldom share a slot, so summing would shuffle them without making them fewer.
    """
    singles = calls.filter(HAS_PHONE_NUMBER).selectExpr(
        "customer_phone",
        "ended_at AS first_ended_at",
        "ended_at AS last_ended_at",
        "1 AS calls_count",
        "int(status = 'abandoned') AS abandoned",
        "wait_seconds",
        "call_id AS last_call_id",
        "status AS last_status",
    )
    is_frequent = has_frequent_key(singles, "customer_phone")
    per_slot = singles.filter(is_frequent).groupBy(
        interval_index("first_ended_at", gap).alias("slot"), "customer_phone"
    )
    return (
        per_slot.agg(*_session_aggregates())
        .drop("slot")
        .unionByName(singles.filter(~is_frequent))
    )


def merge_sessions(
    pieces: DataFrame, gap: timedelta = HALF_HOUR, *extra: Column
) -> DataFrame:
    """Join each number's pieces or sessions that lie less than ``gap`` apart, with ``extra`` aggregates."""
    # Sorting looks at the first eight bytes first, and those of phone numbers are all alike.
    number = ["number_hash", "customer_phone"]
    in_order = Window.partitionBy(*number).orderBy("first_ended_at")
    reached = F.max("last_ended_at").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("number_hash", xxhash64("customer_phone"))
        .withColumn("opens", col("first_ended_at") >= shift_timestamp(reached, gap))
        .withColumn("session", count_if("opens").over(in_order))
        .groupBy(*number, "session")
        .agg(*_session_aggregates(), *extra)
        .drop("number_hash", "session")
    )


def callback_deadlines(events: DataFrame, within: timedelta = HALF_HOUR) -> DataFrame:
    """The abandoned events whose caller can be rung back, with the time by which that is due."""
    watched = events.filter(f"status = 'abandoned' AND {HAS_PHONE_NUMBER}")
    due_at = shift_timestamp("arrived_at", within).alias("due_at")
    return watched.select(
        "event_id", "call_id", "customer_phone", "queue", due_at, "arrived_at"
    )


def unfulfilled_callbacks(
    watches: DataFrame, events: DataFrame, within: timedelta = HALF_HOUR
) -> DataFrame:
    """The watches for which no conversation with the caller arrives after them and by their due time."""
    conversations = events.filter(f"{IS_HANDLED} AND {HAS_PHONE_NUMBER}")
    return anti_join_within(
        watches, conversations, "customer_phone", "arrived_at", within
    )
