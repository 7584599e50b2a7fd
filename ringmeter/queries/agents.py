"""Agent reports: performance, time utilization and call handling."""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.plans import agent_time, roster, workforce
from ringmeter.queries.workspace import Workspace
from ringmeter.sources.inputs import read_tables
from ringmeter.streaming import windows


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's KPIs over the full call history and their rank within their team.

    Returns one row per agent on the roster, based on completed and transferred calls. Agents with equal
    call counts share a rank.
    """
    return workforce.scorecard(*read_tables(spark, data_dir, "calls", "agents"))


def daily_top_agents_per_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents by handled calls per day and queue.

    Includes each agent's share of the calls that agents handled in that queue and day. Ties are broken by id.
    """
    return workforce.daily_top_agents(*read_tables(spark, data_dir, "calls", "agents"))


def stream_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten agents by handled calls per ten-minute sliding window with a streaming query.

    Returns one row per window and rank. A late-arriving call updates the five windows containing its end time.
    """
    workspace = Workspace(spark, data_dir)
    calls = workspace.inputs.stream("calls")
    agents = workspace.inputs.read("agents")
    windows.start_leaderboards(
        calls, agents, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return windows.leaderboards_table(spark, workspace.output).read()


def skill_routing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call metrics per queue for its primary team, cross-skilled agents and agents without the skill.

    Returns one row per queue and fit category. Talk time, transfer rate and ratings show the cost of routing
    outside the primary team.
    """
    return workforce.routing_fit(*read_tables(spark, data_dir, "calls", "agents"))


def calls_by_team_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate handled calls per day, attributed to the agent's team as of call end time.

    Returns one row per day and team. Using the current roster would reattribute past calls after a team change.
    """
    calls, agents, feed = read_tables(spark, data_dir, "calls", "agents", "agent_feed")
    accepted = roster.accepted_agent_rows(roster.validate_agent_feed(feed, agents))
    return workforce.calls_by_team(calls, agents, accepted)


def quality_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, deterministic sample of up to two calls per agent and day for supervisor review.

    Each sampled call is weighted by the number of calls it represents.
    """
    return workforce.review_sample(*read_tables(spark, data_dir, "calls"))


def agent_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's hourly occupancy, counting overlapping call time once.

    Returns one row per agent and hour with any call time, measured from answer to call end.
    """
    return agent_time.hourly_occupancy(*read_tables(spark, data_dir, "calls"))


def agent_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each agent's work sessions from their calls.

    There are no login or logout events, so an inactivity gap of more than 30 minutes ends a session.
    """
    return agent_time.work_sessions(*read_tables(spark, data_dir, "calls"))


def agent_overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that an agent answered while still recorded on another call.

    Returns one row per such call. Overlaps suggest shared logins, lines left open or clock skew.
    """
    return agent_time.overlapping_calls(*read_tables(spark, data_dir, "calls"))
