"""Table integrity constraints: count violations and classify source rows for loading.

Parquet does not enforce unique, foreign key or check constraints. The jobs that write the tables do, but tables
can also be bulk loaded when a store is initialized, and those copies may be corrupt.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ringmeter import schemas
from ringmeter.functions import rules
from ringmeter.operators.keyed import left_join_null_safe, with_key_exists_flag


class Constraints(NamedTuple):
    """A table's constraints. The first ``unique`` column is the primary key. Nulls violate only ``required``."""

    required: Sequence[str]
    unique: Sequence[str]
    lengths: Mapping[str, int]
    values: Mapping[str, str] = {}
    references: Mapping[str, str] = {}

    def row_rules(self) -> dict[tuple[str, str], str]:
        """Return SQL predicates that match row-level violations, keyed by (column, rule)."""
        return (
            {(name, "required"): rules.any_null(name) for name in self.required}
            | {
                (name, "length"): rules.any_too_long({name: limit})
                for name, limit in self.lengths.items()
            }
            | {
                (name, "value"): f"{name} IS NOT NULL AND ({predicate})"
                for name, predicate in self.values.items()
            }
        )

    def reference_rules(self) -> dict[tuple[str, str], str]:
        """Return foreign key violation predicates by (column, rule), for rows from ``_join_referenced_tables``."""
        return {
            (name, "reference"): f"{name} IS NOT NULL AND known_{name} IS NULL"
            for name in self.references
        }


# In dependency order: each table comes after the tables it references.
CONSTRAINTS = {
    "queues": Constraints(
        required=(
            "queue_id",
            "queue_name",
            "sla_threshold_seconds",
            "priority",
            "is_active",
        ),
        unique=("queue_id",),
        lengths=schemas.QUEUE_TEXT_LIMITS,
    ),
    "agents": Constraints(
        required=tuple(schemas.AGENT_FIELDS),
        unique=("agent_id", "email"),
        lengths=schemas.AGENT_TEXT_LIMITS,
    ),
    "calls": Constraints(
        required=(
            *(
                "call_id",
                "queue_id",
                "call_type",
                "started_at",
                "ended_at",
                "status",
                "sla_met",
            ),
            *(
                "wait_seconds",
                "talk_seconds",
                "hold_seconds",
                "wrap_up_seconds",
                "transfer_count",
            ),
        ),
        unique=("call_id",),
        lengths={
            name.replace("queue", "queue_id"): limit
            for name, limit in schemas.EVENT_TEXT_LIMITS.items()
        },
        values={
            "call_type": rules.null_or_not_in("call_type", schemas.CALL_TYPES),
            "status": rules.null_or_not_in("status", schemas.STATUSES),
            "customer_rating": rules.out_of_range(
                "customer_rating", schemas.RATING_RANGE
            ),
            "sentiment_score": rules.out_of_range(
                "sentiment_score", schemas.SENTIMENT_RANGE
            ),
        },
        references={"agent_id": "agents", "queue_id": "queues"},
    ),
    "global_metrics": Constraints(
        required=("id", "name", "value", "time_window", "calculated_at"),
        unique=("id",),
        lengths=schemas.METRIC_TEXT_LIMITS,
        references={"queue_id": "queues"},
    ),
}


def _join_referenced_tables(
    df: DataFrame, constraints: Constraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    for column, table_name in constraints.references.items():
        # Referenced keys may not be unique, so deduplicate them to avoid join fan-out.
        df = with_key_exists_flag(
            df, tables[table_name].select(column).distinct(), column, f"known_{column}"
        )
    return df


def _table_violations(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    constraints = CONSTRAINTS[name]
    checks = constraints.row_rules() | constraints.reference_rules()
    counts = ", ".join(
        f"'{column}', '{rule}', count_if({predicate})"
        for (column, rule), predicate in checks.items()
    )
    results = _join_referenced_tables(tables[name], constraints, tables).selectExpr(
        f"stack({len(checks)}, {counts})", "count(1)"
    )
    for column in constraints.unique:
        duplicates = (
            f"coalesce(sum(count) FILTER (WHERE count > 1 AND {column} IS NOT NULL), 0)"
        )
        key_counts = tables[name].groupBy(column).count()
        results = results.union(
            key_counts.selectExpr(
                f"'{column}'", "'unique'", duplicates, "coalesce(sum(count), 0)"
            )
        )
    report = results.toDF("column_name", "rule", "violations", "rows_checked")
    return report.select(
        lit(name).alias("table_name"),
        "column_name",
        "rule",
        "rows_checked",
        "violations",
    )


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked and violating rows per table, column and rule. Every row with a duplicated key is a violation."""
    return reduce(
        DataFrame.union, [_table_violations(name, tables) for name in CONSTRAINTS]
    )


def with_load_outcomes(
    name: str, df: DataFrame, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a load ``outcome`` to each source row, checking foreign keys against ``loaded_tables``.

    The outcome is the first match among 'invalid', 'orphan', 'duplicate_key', 'duplicate_email' and 'loaded'.
    Among duplicates that pass all earlier checks, the row with the lowest ``row_id`` is kept.
    """
    constraints = CONSTRAINTS[name]
    failure_reason = when(~rules.passes_all_rules(constraints.row_rules()), "invalid")
    if constraints.references:
        failure_reason = failure_reason.when(
            ~rules.passes_all_rules(constraints.reference_rules()), "orphan"
        )
    validated = _join_referenced_tables(df, constraints, loaded_tables).select(
        *df.columns, failure_reason.alias("outcome")
    )

    for column in constraints.unique:
        valid_by_key = validated.filter("outcome IS NULL").groupBy(column)
        duplicates = valid_by_key.agg(
            F.min("row_id").alias("first"), count("*").alias("copies")
        ).filter("copies > 1")
        label = (
            "duplicate_key"
            if column == constraints.unique[0]
            else f"duplicate_{column}"
        )
        outcome = coalesce("outcome", when(col("row_id") > col("first"), label))
        validated = left_join_null_safe(validated, duplicates, [column]).select(
            *df.columns, outcome.alias("outcome")
        )
    return validated.fillna({"outcome": "loaded"})
