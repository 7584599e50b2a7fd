"""Queries that load, validate and list agents and queues."""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.jobs.roster import insert_queues, upsert_agents, write_roster_history
from ringmeter.plans import roster, serving
from ringmeter.queries.workspace import Workspace
from ringmeter.sources.inputs import read_tables


def agents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the agent feed, preserving hire dates and email uniqueness, and return the agents table.

    The latest valid feed row per agent is applied. Rows with missing values, text over the length limit or
    another agent's email are saved separately with the rejection reason.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store("agents")
    upsert_agents(store, workspace.inputs.read("agent_feed"))
    return store.table("agents").read()


def queues_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new queues from the queue feed, leaving existing ones unchanged, and return the queues table.

    The first valid row per new id is inserted, with defaults for its SLA threshold, priority and active flag.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store("queues")
    insert_queues(store, workspace.inputs.read("queue_feed"))
    return store.table("queues").read()


def roster_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with missing values, text over the length limit, duplicate keys or shared emails.

    Returns one row per agent or queue feed row with a finding, so that feed owners can fix it before a
    load.
    """
    return roster.audit_feeds(
        *read_tables(spark, data_dir, "agent_feed", "queue_feed", "agents")
    )


def agent_roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each agent's team, skills and active flag.

    The upsert overwrites these values, whereas the history table keeps every version with its validity
    interval.
    """
    agents, feed = read_tables(spark, data_dir, "agents", "agent_feed")
    return write_roster_history(agents, feed, Workspace(spark, data_dir).output).read()


def active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active agents, ordered by name.

    Names sort by code point, with ties broken by id. The hire date is returned as a string.
    """
    return serving.active_agents(*read_tables(spark, data_dir, "agents"))


def active_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active queues, ordered by priority.

    The lowest priority number comes first; ties are broken by name and then by id.
    """
    return serving.active_queues(*read_tables(spark, data_dir, "queues"))


def agents_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active agents by skill, with the number of agents who have each skill.

    Returns one row per agent and distinct skill, with a null skill for an agent who has none. A count of one
    marks a skill that depends on a single agent.
    """
    return serving.agents_by_skill(*read_tables(spark, data_dir, "agents"))
