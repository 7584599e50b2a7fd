"""Staffing reports: required agents per queue, and pools of queues that share agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ringmeter.functions.clock import HALF_HOUR, floor_to, utc_day
from ringmeter.functions.display import SLA_GOOD
from ringmeter.functions.erlang import required_agents
from ringmeter.functions.measures import (
    IS_HANDLED,
    IS_INBOUND,
    safe_ratio,
    build_aggregates,
)
from ringmeter.operators.graphs import connected_components
from ringmeter.operators.keyed import left_join_null_safe
from ringmeter.sources.scratch import materialize_checkpoint


def requirement(
    calls: DataFrame, queues: DataFrame, target: float = SLA_GOOD / 100
) -> DataFrame:
    """Compute the agents required to meet the ``target`` service level per queue and half hour, using Erlang C."""
    intervals = calls.groupBy(
        "queue_id", floor_to("started_at", HALF_HOUR).alias("interval_start")
    ).agg(
        expr(f"count_if({IS_INBOUND}) AS offered"),
        expr(
            f"sum(if({IS_HANDLED}, bigint(talk_seconds) + hold_seconds + wrap_up_seconds, 0)) AS work"
        ),
        *build_aggregates("handled"),
    )
    avg_handle_time = safe_ratio(
        "sum(work) OVER (PARTITION BY queue_id)",
        "sum(handled) OVER (PARTITION BY queue_id)",
    )
    staffing = required_agents(
        "load_erlangs", "greatest(sla_threshold_seconds, 0) / mean_work", target
    )
    return (
        intervals.withColumn("mean_work", avg_handle_time)
        .filter("offered > 0 AND mean_work > 0")
        .join(queues.select("queue_id", "sla_threshold_seconds"), "queue_id")
        .withColumn(
            "load_erlangs",
            col("offered") * col("mean_work") / HALF_HOUR.total_seconds(),
        )
        .withColumn("staff", staffing)
        .selectExpr(
            "queue_id",
            "interval_start",
            "offered",
            "load_erlangs",
            "staff.agents AS agents_required",
            "100 * staff.level AS expected_sla_percent",
        )
    )


def shared_pools(calls: DataFrame) -> DataFrame:
    """Group queues and agents connected by handled calls into daily pools, identified by their lowest queue id.

    Each agent is replaced by edges from one of their queues to the others, so connected components are
    computed on a graph of queues only.
    """
    handled = calls.filter(f"{IS_HANDLED} AND agent_id IS NOT NULL")
    agent_queues = materialize_checkpoint(
        handled.select(
            utc_day("ended_at").alias("day"), "agent_id", "queue_id"
        ).distinct()
    )
    anchor_queues = agent_queues.groupBy("day", "agent_id").agg(
        F.min("queue_id").alias("home")
    )
    edges = left_join_null_safe(
        agent_queues, anchor_queues, ["day", "agent_id"]
    ).selectExpr(
        "struct(day, queue_id) AS node", "struct(day, home AS queue_id) AS other"
    )
    pools = connected_components(edges).selectExpr(
        "node.day", "node.queue_id AS home", "root.queue_id AS root"
    )

    agent_members = anchor_queues.selectExpr(
        "day", "'agent' AS member_type", "agent_id AS member_id", "home"
    )
    queue_members = agent_queues.selectExpr(
        "day", "'queue'", "queue_id", "queue_id AS home"
    ).distinct()
    members = left_join_null_safe(
        agent_members.union(queue_members), pools, ["day", "home"]
    ).selectExpr("day", "member_type", "member_id", "coalesce(root, home) AS pool_id")
    pool_sizes = members.groupBy("day", "pool_id").agg(
        expr("count_if(member_type = 'queue') AS pool_queues"),
        expr("count_if(member_type = 'agent') AS pool_agents"),
    )
    return left_join_null_safe(members, pool_sizes, ["day", "pool_id"])
