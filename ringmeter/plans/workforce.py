"""Agent performance reports: scorecards, rankings, routing fit, team attribution and review samples."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from ringmeter.functions.clock import (
    floor_to,
    shift_timestamp,
    timestamp_sequence,
    utc_day,
)
from ringmeter.functions.measures import (
    IS_HANDLED,
    kpi_column,
    kpi_columns,
    percent,
    safe_ratio,
    sum_aggregates,
    build_aggregates,
    get_required_aggregates,
)
from ringmeter.operators.asof import asof_join_backward
from ringmeter.operators.keyed import left_join_null_safe, last_per_key, top_n_per_key
from ringmeter.plans.roster import FEED_ORDER
from ringmeter.sources.scratch import materialize_checkpoint


def handled_by_agents(calls: DataFrame) -> DataFrame:
    """Filter to completed and transferred calls with a non-null ``agent_id``."""
    return calls.filter(f"{IS_HANDLED} AND agent_id IS NOT NULL")


def scorecard(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute each agent's KPIs over all handled calls, their team's average talk time and their team rank."""
    kpi_by_alias = {
        "avg_talk_time": "avg_talk_seconds",
        "sla_percent": "sla_percent",
        "transfer_rate": "transfer_rate",
        "avg_rating": "avg_customer_rating",
        "fcr_rate": "fcr_rate",
    }
    agent_totals = (
        handled_by_agents(calls)
        .groupBy("agent_id")
        .agg(*build_aggregates(*get_required_aggregates(kpi_by_alias.values())))
    )
    roster = agents.select("agent_id", "full_name", "primary_queue")
    roster_totals = materialize_checkpoint(
        roster.join(agent_totals, "agent_id", "left").fillna(0)
    )

    # Rank each team's distinct call counts to avoid shuffling all of its agents into a single task.
    count_histogram = roster_totals.groupBy("primary_queue", "calls_count").agg(
        F.count("*").alias("agents"), *sum_aggregates("talk_sum")
    )
    team_partition = "PARTITION BY primary_queue"
    team_talk_time = safe_ratio(
        f"sum(talk_sum) OVER ({team_partition})",
        f"sum(agents * calls_count) OVER ({team_partition})",
    )
    team_ranks = count_histogram.select(
        "primary_queue",
        "calls_count",
        team_talk_time.alias("team_avg_talk_time"),
        expr(
            f"int(1 + sum(agents) OVER ({team_partition} ORDER BY calls_count DESC) - agents) AS team_rank"
        ),
    )
    return left_join_null_safe(
        roster_totals, team_ranks, ["primary_queue", "calls_count"]
    ).select(
        "agent_id",
        "full_name",
        "primary_queue",
        "calls_count",
        *[
            kpi_column(kpi_name).alias(alias)
            for alias, kpi_name in kpi_by_alias.items()
        ],
        "team_avg_talk_time",
        "team_rank",
    )


def _rank_top_agents(agent_counts: DataFrame, keys: list[str], count: int) -> DataFrame:
    ranked = top_n_per_key(agent_counts, keys, [desc("calls_count"), "agent_id"], count)
    return ranked.select(*keys, "position", "agent_id", "full_name", "calls_count")


def daily_top_agents(calls: DataFrame, agents: DataFrame, count: int = 10) -> DataFrame:
    """Return the top agents by handled calls per day and queue, with their share of the queue's calls."""
    keys = ["day", "queue_id"]
    counts = (
        handled_by_agents(calls)
        .groupBy(utc_day("ended_at").alias("day"), "queue_id", "agent_id")
        .agg(*build_aggregates("calls_count"))
        .join(agents.select("agent_id", "full_name"), "agent_id")
    )
    totals = counts.groupBy(*keys).agg(F.sum("calls_count").alias("total"))
    top_agents = _rank_top_agents(counts, keys, count).join(totals, keys)
    return top_agents.withColumn("share_percent", percent("calls_count", "total")).drop(
        "total"
    )


def calls_per_slot(calls: DataFrame, step: timedelta) -> DataFrame:
    """Count handled calls per agent and time slot, based on call end time."""
    per_slot = handled_by_agents(calls).groupBy(
        floor_to("ended_at", step).alias("slot_start"), "agent_id"
    )
    return per_slot.agg(*build_aggregates("calls_count"))


def explode_sliding_windows(
    slots: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Emit each row once per window that contains its slot. Windows span ``length`` and slide by ``step``."""
    window_ends = timestamp_sequence(
        shift_timestamp("slot_start", step), shift_timestamp("slot_start", length), step
    )
    return slots.withColumn("window_end", explode(window_ends))


def leaderboards(
    windowed_counts: DataFrame, agents: DataFrame, count: int = 10
) -> DataFrame:
    """Sum the per-slot call counts and return the top agents on the roster for each ``window_end``."""
    counts = windowed_counts.groupBy("window_end", "agent_id").agg(
        *sum_aggregates("calls_count")
    )
    return _rank_top_agents(
        counts.join(agents.select("agent_id", "full_name"), "agent_id"),
        ["window_end"],
        count,
    )


def routing_fit(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute call metrics per queue for its primary team, other agents with the skill and agents without it."""
    kpi_names = ("avg_talk_seconds", "transfer_rate", "avg_customer_rating")
    agg_names = get_required_aggregates(kpi_names)
    agent_totals = (
        handled_by_agents(calls)
        .groupBy("agent_id", "queue_id", "skill_used")
        .agg(*build_aggregates(*agg_names))
    )
    fit_sql = """CASE WHEN primary_queue = queue_id THEN 'primary'
                  WHEN array_contains(skills, queue_id) THEN 'skilled' ELSE 'unskilled' END AS fit"""
    lacks_skill_sql = (
        "skill_used IS NOT NULL AND array_contains(skills, skill_used) IS NOT TRUE"
    )
    per_fit = (
        agent_totals.join(
            agents.select("agent_id", "primary_queue", "skills"), "agent_id"
        )
        .groupBy("queue_id", expr(fit_sql))
        .agg(
            *sum_aggregates(*agg_names),
            count_distinct("agent_id").alias("agents"),
            expr(f"sum(if({lacks_skill_sql}, calls_count, 0)) AS skill_not_held"),
        )
    )
    share = percent(
        "calls_count", "sum(calls_count) OVER (PARTITION BY queue_id)"
    ).alias("share_percent")
    return per_fit.select(
        "queue_id",
        "fit",
        "calls_count",
        "agents",
        share,
        "skill_not_held",
        *kpi_columns(*kpi_names),
    )


def calls_by_team(
    calls: DataFrame, agents: DataFrame, accepted_feed: DataFrame
) -> DataFrame:
    """Aggregate calls handled by agents on the roster per day and team, using the team as of call end time."""
    handled = handled_by_agents(calls).select(
        "agent_id", "ended_at", "queue_id", "talk_seconds", "sla_met"
    )
    agent_columns = ["agent_id", "primary_queue", "is_active"]
    updates = accepted_feed.select(*agent_columns, *FEED_ORDER).join(
        agents.select("agent_id"), "agent_id", "left_semi"
    )
    # Roster records have a null timestamp, so they sort before every call and feed row.
    all_versions = updates.unionByName(
        agents.select(*agent_columns), allowMissingColumns=True
    )
    agent_history = materialize_checkpoint(
        last_per_key(all_versions, ["agent_id", "submitted_at"], ["feed_id"])
    )

    attributed_calls = asof_join_backward(
        handled, agent_history, "agent_id", "ended_at", FEED_ORDER, "in_force"
    )
    per_team = (
        attributed_calls.filter("in_force IS NOT NULL")
        .groupBy(
            utc_day("ended_at").alias("day"),
            col("in_force.primary_queue").alias("team"),
        )
        .agg(
            *build_aggregates("calls_count", "talk_sum", "within_sla"),
            count_distinct("agent_id").alias("agents"),
            expr("count_if(queue_id != in_force.primary_queue) AS other_queue_calls"),
            expr("count_if(NOT in_force.is_active) AS inactive_agent_calls"),
        )
    )
    return per_team.select("*", *kpi_columns("avg_talk_seconds", "sla_percent")).drop(
        "talk_sum", "within_sla"
    )


def review_sample(calls: DataFrame, size: int = 2, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` handled calls per agent and day, with sampling weights.

    Calls are ordered by a seeded hash of their id, so the sample is deterministic for a given input and seed.
    """
    keys = ["agent_id", "day"]
    eligible = handled_by_agents(calls).select(
        "agent_id", utc_day("ended_at").alias("day"), "call_id"
    )
    sampled = top_n_per_key(
        eligible, keys, [xxhash64(lit(seed), "call_id"), "call_id"], size
    )
    populations = eligible.groupBy(*keys).agg(F.count("*").alias("population"))
    weight_sql = f"population / least(population, {size}) AS weight"
    return sampled.join(populations, keys).selectExpr(
        *keys, "position AS draw", "call_id", "population", weight_sql
    )
