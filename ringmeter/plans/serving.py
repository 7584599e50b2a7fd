"""Dashboard queries over the metrics, agents and queues tables.

Each run of a time window is identified by its overall ``calls_count`` row. Metric names are not guaranteed
to be unique within a run, so reads deduplicate by keeping the last row written (highest id).
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    replace,
    unix_micros,
)

from ringmeter.functions.clock import from_micros
from ringmeter.functions.measures import OVERALL_KPIS, percent
from ringmeter.operators.keyed import (
    left_join_null_safe,
    last_per_key,
    with_row_number,
    top_n,
)
from ringmeter.plans.metrics import AGENT_PREFIX, STATUS_PREFIX
from ringmeter.schemas import AGENT_FIELDS, QUEUE_FIELDS
from ringmeter.settings import DEFAULT_RUNS, WINDOWS

IS_RUN_MARKER = "name = 'calls_count' AND queue_id IS NULL"

_VALUE_AS_BIGINT = "try_cast(rint(value) AS bigint)"


class LatestRuns:
    """The latest run of each time window in a snapshot of the metrics table.

    A small job collects the latest run timestamp per window label. Reads then filter on these timestamps
    as literals, which lets scans skip older runs and avoids a join.
    """

    def __init__(self, metrics: DataFrame) -> None:
        latest_runs = (
            metrics.filter(IS_RUN_MARKER)
            .groupBy("time_window")
            .agg(unix_micros(F.max("calculated_at")))
        )
        self.times = {
            window: from_micros(epoch_micros)
            for window, epoch_micros in latest_runs.collect()
        }
        self.metrics = metrics

    def rows(self, windows: Collection[str]) -> DataFrame:
        """Return the rows from the latest run of each given window, skipping windows with no runs."""
        is_latest = lit(False)
        for window in sorted(self.times.keys() & windows):
            is_latest |= (col("time_window") == window) & (
                col("calculated_at") == self.times[window]
            )
        return self.metrics.filter(is_latest)


def zero_metrics(timestamps: DataFrame) -> DataFrame:
    """Expand each row into a zero for every window and overall KPI, as defaults before the first run."""
    windows = timestamps.withColumn("time_window", explode(lit(list(WINDOWS))))
    return windows.withColumn("name", explode(lit(list(OVERALL_KPIS)))).withColumn(
        "value", lit(0.0)
    )


def recent_overall(metrics: DataFrame, count: int = 100) -> DataFrame:
    """Return the most recent overall metric rows (null ``queue_id``)."""
    overall = metrics.filter("queue_id IS NULL").select(
        "id", "name", "value", "time_window", "calculated_at"
    )
    return top_n(overall, [desc("calculated_at"), "time_window", "name", "id"], count)


def latest_overall(runs: LatestRuns) -> DataFrame:
    """Return overall, status and agent metrics from each window's latest run, or zeros if no runs exist."""
    if runs.times:
        rows = last_per_key(
            runs.rows(runs.times).filter("queue_id IS NULL"),
            ["name", "time_window"],
            ["id"],
        )
    else:
        rows = zero_metrics(
            runs.metrics.sparkSession.sql("SELECT now() AS calculated_at")
        )
    return rows.select("time_window", "name", "value", "calculated_at")


def latest_per_queue(
    runs: LatestRuns, windows: Collection[str] = tuple(WINDOWS)
) -> DataFrame:
    """Return per-queue metrics from each window's latest run. Missing queues never fall back to older runs."""
    keys = ["time_window", "queue_id", "name"]
    rows = runs.rows(windows).filter("queue_id IS NOT NULL")
    return last_per_key(rows.select(*keys, "id", "value"), keys, ["id"]).drop("id")


def _latest_counts(
    runs: LatestRuns, prefix: str, key_column: str, window: str
) -> DataFrame:
    """Return the latest run's metrics named ``<prefix><key>``, one row per key, with the key in ``key_column``."""
    rows = runs.rows([window]).filter(
        isnull("queue_id") & col("name").startswith(prefix)
    )
    keyed_metrics = rows.select(
        replace("name", lit(prefix)).alias(key_column), "time_window", "id", "value"
    )
    return last_per_key(keyed_metrics, [key_column], ["id"])


def status_distribution(
    runs: LatestRuns, window: str = DEFAULT_RUNS.detail_window
) -> DataFrame:
    """Return the call count and share per status in the latest run, ranked by descending count."""
    counts = _latest_counts(runs, STATUS_PREFIX, "status", window).withColumn(
        "count", expr(_VALUE_AS_BIGINT)
    )
    return counts.select(
        expr(
            "row_number() OVER (PARTITION BY time_window ORDER BY value DESC, status) AS position"
        ),
        "status",
        "count",
        percent("count", "sum(count) OVER (PARTITION BY time_window)").alias(
            "share_percent"
        ),
    )


def top_agents(
    runs: LatestRuns,
    agents: DataFrame,
    count: int = 10,
    window: str = DEFAULT_RUNS.detail_window,
) -> DataFrame:
    """Return the top agents on the roster by handled calls in the latest run.

    Runs store only a call count per agent, so the other three metrics that consumers expect are set to 0.
    ``workforce.scorecard`` computes them from the calls.
    """
    agent_counts = _latest_counts(runs, AGENT_PREFIX, "agent_id", window).join(
        agents, "agent_id"
    )
    return top_n(agent_counts, [desc("value"), "agent_id"], count).selectExpr(
        "position",
        "agent_id",
        "full_name",
        f"{_VALUE_AS_BIGINT} AS calls_count",
        "0D AS avg_talk_time",
        "0D AS sla_percent",
        "0D AS avg_rating",
    )


def active_agents(agents: DataFrame) -> DataFrame:
    """Return the active agents, numbered in name order."""
    active = with_row_number(
        agents.filter("is_active").select(*AGENT_FIELDS), ["full_name", "agent_id"]
    )
    return active.withColumn("hire_date", col("hire_date").cast("string"))


def active_queues(queues: DataFrame) -> DataFrame:
    """Return the active queues, numbered by priority and name. The table is maintained manually and stays small."""
    position_sql = "row_number() OVER (PARTITION BY is_active ORDER BY priority, queue_name, queue_id)"
    return queues.filter("is_active").selectExpr(
        f"{position_sql} AS position", *QUEUE_FIELDS
    )


def agents_by_skill(agents: DataFrame) -> DataFrame:
    """Return one row per active agent and skill, with the skill's agent count overall and in the agent's team."""
    skill_sql = "explode_outer(array_distinct(array_compact(skills))) AS skill"
    agent_skills = agents.filter("is_active").selectExpr(
        skill_sql, "agent_id", "full_name", "primary_queue"
    )
    per_team = agent_skills.groupBy("skill", "primary_queue").agg(
        F.count("*").alias("team_agents_with_skill")
    )
    overall = per_team.groupBy("skill").agg(
        F.sum("team_agents_with_skill").alias("agents_with_skill")
    )
    with_counts = left_join_null_safe(
        agent_skills,
        left_join_null_safe(per_team, overall, ["skill"]),
        ["skill", "primary_queue"],
    )
    return with_counts.select(
        *agent_skills.columns, "agents_with_skill", "team_agents_with_skill"
    )
