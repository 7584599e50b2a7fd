"""Shared call KPI definitions: additive base aggregates and the metrics derived from them.

Base aggregates can be summed across sets of calls, so every job can pre-aggregate before a shuffle, fan-out or merge.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# SQL predicates on a call.
IS_HANDLED = "status IN ('completed', 'transferred')"
IS_UNANSWERED = "status IN ('abandoned', 'voicemail')"
IS_INBOUND = "call_type = 'inbound'"
HAS_PHONE_NUMBER = "customer_phone != ''"

HANDLE_SECONDS = "bigint(wait_seconds) + talk_seconds + hold_seconds + wrap_up_seconds"

BASE_AGGREGATES = {
    "calls_count": "count(1)",
    "handled": f"count_if({IS_HANDLED})",
    "completed": "count_if(status = 'completed')",
    "abandoned": "count_if(status = 'abandoned')",
    "transferred": "count_if(status = 'transferred')",
    "within_sla": "count_if(sla_met)",
    "resolved": "count_if(is_first_call_resolution)",
    "rated": "count(customer_rating)",
    "scored": "count(sentiment_score)",
    "wait_sum": "sum(wait_seconds)",
    "talk_sum": "sum(talk_seconds)",
    "handle_sum": f"sum({HANDLE_SECONDS})",
    "rating_sum": "sum(customer_rating)",
    "sentiment_sum": "sum(sentiment_score)",
}

# Every KPI except the call count is a ratio of two base aggregates: (numerator, denominator, scale).
_RATIO_KPIS = {
    "avg_wait_seconds": ("wait_sum", "calls_count", 1),
    "avg_talk_seconds": ("talk_sum", "calls_count", 1),
    "avg_handle_time": ("handle_sum", "calls_count", 1),
    "sla_percent": ("within_sla", "calls_count", 100),
    "abandonment_rate": ("abandoned", "calls_count", 100),
    "transfer_rate": ("transferred", "calls_count", 100),
    # Producers flag calls of any status as resolved, so this rate can exceed 100.
    "fcr_rate": ("resolved", "completed", 100),
    "avg_customer_rating": ("rating_sum", "rated", 1),
    "avg_sentiment": ("sentiment_sum", "scored", 1),
}

OVERALL_KPIS = ("calls_count", *_RATIO_KPIS)
QUEUE_KPIS = ("calls_count", "avg_wait_seconds", "sla_percent", "abandonment_rate")


def safe_ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Divide two SQL expressions and scale the result as a double; 0 for null input or a zero denominator."""
    return expr(f"coalesce(try_divide({scale}D * ({numerator}), {denominator}), 0D)")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; 0 for null input or a zero denominator."""
    return safe_ratio(numerator, denominator, 100)


def build_aggregates(*names: str, of: str | None = None) -> list[Column]:
    """Build the named base aggregates over calls, optionally filtered by the SQL predicate ``of``."""
    filter_clause = f" FILTER (WHERE {of})" if of else ""
    return [expr(f"{BASE_AGGREGATES[name]}{filter_clause} AS {name}") for name in names]


def sum_aggregates(*names: str) -> list[Column]:
    """Build sum expressions that roll up partial aggregates."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def get_required_aggregates(kpi_names: Iterable[str]) -> list[str]:
    """Return the names of the base aggregates needed to compute the given KPIs."""
    required = {"calls_count"}.union(
        *(_RATIO_KPIS[name][:2] for name in kpi_names if name in _RATIO_KPIS)
    )
    return [name for name in BASE_AGGREGATES if name in required]


def kpi_column(name: str) -> Column:
    """Compute one KPI from a row of base aggregates. Null aggregates are treated as no calls and yield 0."""
    return (
        expr("coalesce(calls_count, 0)")
        if name == "calls_count"
        else safe_ratio(*_RATIO_KPIS[name])
    )


def kpi_columns(*names: str) -> list[Column]:
    """Return one column per KPI, aliased to the KPI name."""
    return [kpi_column(name).alias(name) for name in names]
