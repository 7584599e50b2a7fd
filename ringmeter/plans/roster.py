"""Validate and apply the agent and queue feeds, and maintain agent history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from ringmeter import schemas
from ringmeter.functions import rules
from ringmeter.operators.hot_keys import with_skew_aware_running_aggregates
from ringmeter.operators.keyed import left_join_null_safe, first_per_key, last_per_key
from ringmeter.operators.scan import RunningAggregate
from ringmeter.sources.scratch import materialize_checkpoint

FEED_ORDER = ("submitted_at", "feed_id")

AGENT_RULES = {
    "missing_value": rules.any_null(
        "agent_id", "full_name", "email", "primary_queue", "hire_date"
    ),
    "too_long": rules.any_too_long(schemas.AGENT_TEXT_LIMITS),
}
QUEUE_RULES = {
    "missing_value": rules.any_null("queue_id", "queue_name"),
    "too_long": rules.any_too_long(schemas.QUEUE_TEXT_LIMITS),
}

# Columns overwritten by an upsert, preserved from an agent's first record, and tracked in the history.
UPDATE_COLUMNS = (
    "full_name",
    "email",
    "primary_queue",
    "skills",
    "is_active",
    "updated_at",
)
INSERT_ONLY_COLUMNS = ("hire_date", "created_at")
TRACKED_COLUMNS = ("primary_queue", "skills", "is_active")


def _union_stored_and_feed(agents: DataFrame, feed: DataFrame) -> DataFrame:
    """Union stored agents with feed rows. Stored rows have null ``FEED_ORDER`` columns, so they sort first."""
    return agents.unionByName(feed, allowMissingColumns=True)


def validate_agent_feed(feed: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the rejection ``reasons`` to each agent feed row.

    An email is owned by the stored agent who has it, or else by the agent of the first valid row that uses it.
    """
    candidates = _union_stored_and_feed(
        agents, feed.filter(rules.passes_all_rules(AGENT_RULES))
    )
    email_owners = candidates.groupBy("email").agg(
        min_by("agent_id", struct(*FEED_ORDER)).alias("holder")
    )
    with_owner = left_join_null_safe(feed, email_owners, ["email"])
    return rules.validate_rows(
        with_owner, {**AGENT_RULES, "email_taken": "agent_id != holder"}
    ).drop("holder")


def accepted_agent_rows(validated_feed: DataFrame) -> DataFrame:
    """Return the valid feed rows, defaulting null ``skills`` to an empty array and null ``is_active`` to true."""
    accepted = rules.filter_valid(validated_feed)
    return accepted.withColumn("skills", expr("coalesce(skills, array())")).fillna(
        {"is_active": True}
    )


def upserted_agents(agents: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted rows into the roster, keeping each agent's latest values and original hire and creation dates."""
    updates = accepted.selectExpr(
        "*", "submitted_at AS created_at", "submitted_at AS updated_at"
    )
    sort_key = struct(*FEED_ORDER)
    merged = (
        _union_stored_and_feed(agents, updates)
        .groupBy("agent_id")
        .agg(
            max_by(struct(*UPDATE_COLUMNS), sort_key).alias("new"),
            min_by(struct(*INSERT_ONLY_COLUMNS), sort_key).alias("old"),
        )
    )
    return merged.select("agent_id", "new.*", "old.*").select(*schemas.AGENTS.names)


def roster_records(
    history: DataFrame, agents: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Merge the accepted rows into the ``history`` of each agent's tracked ``state``.

    Agents with no history are seeded from their stored row, with a null timestamp. Only an agent's last
    row in each load is kept.
    """
    agents_without_history = agents.join(history, "agent_id", "left_anti")
    new_records = _union_stored_and_feed(agents_without_history, accepted).select(
        "agent_id", *FEED_ORDER, struct(*TRACKED_COLUMNS).alias("state")
    )
    return last_per_key(
        history.unionByName(new_records), ["agent_id", "submitted_at"], ["feed_id"]
    )


def roster_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with a new version whenever an agent's queue, skills or active flag changes."""
    prior_agg = RunningAggregate("max", "struct(submitted_at, state)", "before")
    with_prior = with_skew_aware_running_aggregates(
        records, "agent_id", ["submitted_at"], {"prior": prior_agg}
    )
    changes = materialize_checkpoint(
        with_prior.filter("NOT state <=> prior.state").drop("prior")
    )
    version_aggs = {
        "version": RunningAggregate("sum", "1", "through"),
        "valid_to": RunningAggregate("min", "submitted_at", "after"),
    }
    return with_skew_aware_running_aggregates(
        changes, "agent_id", ["submitted_at"], version_aggs
    ).selectExpr(
        "agent_id",
        "int(version) AS version",
        "state.*",
        "submitted_at AS valid_from",
        "valid_to",
    )


def validate_queue_feed(feed: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the rejection ``reasons`` to each queue feed row."""
    return rules.validate_rows(feed, QUEUE_RULES)


def new_queues(queues: DataFrame, validated_feed: DataFrame) -> DataFrame:
    """Return the first valid row for each queue ID that is not yet stored, with defaults filled in."""
    deduplicated = first_per_key(
        rules.filter_valid(validated_feed), ["queue_id"], FEED_ORDER
    )
    inserts = deduplicated.join(
        queues.select("queue_id"), "queue_id", "left_anti"
    ).fillna(schemas.QUEUE_DEFAULTS)
    return inserts.selectExpr(*schemas.QUEUE_FIELDS, "submitted_at AS created_at")


def _audit_feed(
    feed: DataFrame, feed_name: str, key: str, feed_rules: Mapping[str, str]
) -> DataFrame:
    """Return the feed rows that fail ``feed_rules`` or have a duplicate key within a load."""
    group_keys = [key, "submitted_at"]
    duplicates = (
        feed.dropna(subset=key)
        .groupBy(*group_keys)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    validated_feed = rules.validate_rows(
        left_join_null_safe(feed, duplicates, group_keys),
        {**feed_rules, "repeated_key": "copies > 1"},
    )
    return rules.filter_invalid(validated_feed).selectExpr(
        f"'{feed_name}' AS feed",
        "feed_id",
        f"{key} AS record_id",
        "reasons AS findings",
    )


def audit_feeds(
    agent_feed: DataFrame, queue_feed: DataFrame, agents: DataFrame
) -> DataFrame:
    """Return rows to review before loading: missing or too-long values, duplicate keys in a load, shared emails."""
    shared_emails = (
        _union_stored_and_feed(agents, agent_feed)
        .dropna(subset="email")
        .groupBy("email")
        .agg(expr("min(agent_id) != max(agent_id) AS is_shared"))
        .filter("is_shared")
    )
    agent_rules = {**AGENT_RULES, "shared_email": "is_shared AND agent_id IS NOT NULL"}
    agent_findings = _audit_feed(
        left_join_null_safe(agent_feed, shared_emails, ["email"]),
        "agent_feed",
        "agent_id",
        agent_rules,
    )
    return agent_findings.union(
        _audit_feed(queue_feed, "queue_feed", "queue_id", QUEUE_RULES)
    )
