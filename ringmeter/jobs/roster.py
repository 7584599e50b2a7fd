"""Load the agent and queue feeds into the store."""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.functions.rules import filter_invalid
from ringmeter.plans import roster
from ringmeter.schemas import (
    BOOLEAN,
    INT,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    schema,
)
from ringmeter.sources.scratch import cached
from ringmeter.sources.store import Store
from ringmeter.sources.table import Table

ROSTER_HISTORY_SCHEMA = schema(
    agent_id=STRING,
    version=INT,
    primary_queue=STRING,
    skills=STRING_ARRAY,
    is_active=BOOLEAN,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
_CHANGE_RECORD_SCHEMA = schema(
    agent_id=STRING,
    submitted_at=TIMESTAMP,
    feed_id=LONG,
    state=schema(primary_queue=STRING, skills=STRING_ARRAY, is_active=BOOLEAN),
)


def _append_rejected_rows(table: Table, validated: DataFrame) -> None:
    """Append rejected rows, skipping any that a previous attempt already wrote."""
    table.append(
        filter_invalid(validated).join(
            table.read(), list(roster.FEED_ORDER), "left_anti"
        )
    )


def upsert_agents(store: Store, feed: DataFrame) -> None:
    """Atomically upsert a roster feed into the agents table, and record rejected rows with their reasons."""
    agents = store.table("agents")
    with cached(roster.validate_agent_feed(feed, agents.read())) as validated:
        _append_rejected_rows(store.table("refused_agents"), validated)
        agents.replace_all(
            roster.upserted_agents(agents.read(), roster.accepted_agent_rows(validated))
        )


def insert_queues(store: Store, feed: DataFrame) -> None:
    """Insert new queues from the feed and record rejected rows. Existing queues are left unchanged."""
    queues = store.table("queues")
    validated = roster.validate_queue_feed(feed)
    _append_rejected_rows(store.table("refused_queues"), validated)
    queues.append(roster.new_queues(queues.read(), validated))


def history_table(spark: SparkSession, location: str) -> Table:
    """Return the SCD Type 2 table that tracks each agent's primary queue, skills and active flag."""
    return Table(spark, location, ROSTER_HISTORY_SCHEMA)


def write_roster_history(agents: DataFrame, feed: DataFrame, location: str) -> Table:
    """Merge the changes in ``feed`` into the roster history. ``agents`` must be the roster before the upsert.

    The underlying change records are stored alongside the history, so feeds can arrive out of order or be replayed.
    """
    accepted = roster.accepted_agent_rows(roster.validate_agent_feed(feed, agents))
    change_records = Table(
        agents.sparkSession, f"{location}/_records", _CHANGE_RECORD_SCHEMA
    )
    change_records.replace_all(
        roster.roster_records(change_records.read(), agents, accepted)
    )
    history = history_table(agents.sparkSession, location)
    history.replace_all(roster.roster_versions(change_records.read()))
    return history
