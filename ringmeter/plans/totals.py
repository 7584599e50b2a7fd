"""Aggregates over the full call history: rollups by day and queue, and a cube over the outcome dimensions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    input_file_name,
    lag,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from ringmeter.functions.clock import utc_day
from ringmeter.functions.measures import (
    HAS_PHONE_NUMBER,
    OVERALL_KPIS,
    BASE_AGGREGATES,
    kpi_columns,
    sum_aggregates,
    build_aggregates,
    get_required_aggregates,
)

CUBE_DIMENSIONS = ("queue_id", "call_type", "status", "disconnect_reason")
_CUBE_BITS = {
    name: 1 << position for position, name in enumerate(reversed(CUBE_DIMENSIONS))
}
_GRAND_TOTAL_GROUPING_ID = sum(_CUBE_BITS.values())

# Every grouping set of the cube is a prefix of one of these sort orders.
_CUBE_SORT_ORDERS = (
    ("queue_id", "call_type", "status", "disconnect_reason"),
    ("call_type", "status", "disconnect_reason"),
    ("status", "disconnect_reason", "queue_id"),
    ("disconnect_reason", "queue_id", "call_type"),
    ("queue_id", "status"),
    ("call_type", "disconnect_reason"),
)

# Maps each column of the daily totals table to its base aggregate.
DAILY_SUMS = {
    "calls_count": "calls_count",
    "sla_met_calls": "within_sla",
    "abandoned_calls": "abandoned",
    "rated_calls": "rated",
    "wait_seconds": "wait_sum",
    "handle_seconds": "handle_sum",
    "rating_sum": "rating_sum",
}


def kpi_rollup(calls: DataFrame) -> DataFrame:
    """Compute the ten KPIs per day and queue, per day, per queue and overall. Null marks a rolled-up dimension."""
    agg_names = get_required_aggregates(OVERALL_KPIS)
    daily = calls.groupBy(utc_day("ended_at").alias("day"), "queue_id").agg(
        *build_aggregates(*agg_names)
    )
    grouped = daily.groupingSets(
        [["day", "queue_id"], ["day"], ["queue_id"]], "day", "queue_id"
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no calls.
    overall = daily.agg(*sum_aggregates(*agg_names))
    rolled_up = grouped.agg(*sum_aggregates(*agg_names)).unionByName(
        overall, allowMissingColumns=True
    )
    return rolled_up.select("day", "queue_id", *kpi_columns(*OVERALL_KPIS))


def daily_increments(calls: DataFrame) -> DataFrame:
    """Compute increments to the daily totals by ingestion date (``stored_on``), call end date and queue."""
    date_columns = utc_day("created_at").alias("stored_on"), utc_day("ended_at").alias(
        "day"
    )
    return calls.groupBy(*date_columns, "queue_id").agg(
        *[
            expr(f"coalesce({BASE_AGGREGATES[agg_name]}, 0) AS {name}")
            for name, agg_name in DAILY_SUMS.items()
        ],
        F.max("created_at").alias("last_created_at"),
    )


def increment_checksums(calls: DataFrame) -> DataFrame:
    """Compute a ``checksum`` per ingestion date (``stored_on``) that changes when a call is added or removed."""
    checksum = concat_ws(":", count("*"), bit_xor(xxhash64("call_id"))).alias(
        "checksum"
    )
    return calls.groupBy(utc_day("created_at").alias("stored_on")).agg(checksum)


def merged_totals(
    totals: DataFrame, increments: DataFrame, stored_on: date | None
) -> DataFrame:
    """Merge one ingestion date's increment into the daily totals, replacing any previous increment for that date.

    Each row stores its contributing increments in ``parts``, which makes the merge idempotent.
    """
    is_target_date = col("stored_on").eqNullSafe(stored_on)
    other_increments = totals.select("day", "queue_id", inline("parts")).filter(
        ~is_target_date
    )
    return (
        other_increments.unionByName(increments.filter(is_target_date))
        .groupBy("day", "queue_id")
        .agg(
            *sum_aggregates(*DAILY_SUMS),
            count("*").alias("increments"),
            F.max("last_created_at").alias("last_created_at"),
            collect_list(struct("stored_on", *DAILY_SUMS, "last_created_at")).alias(
                "parts"
            ),
        )
    )


def archive_manifest(archived_calls: DataFrame) -> DataFrame:
    """Compute daily control totals for archived calls, which must be read directly from files."""
    day = utc_day("ended_at")
    with_file_name = archived_calls.select("*", input_file_name().alias("file"))
    partial_totals = with_file_name.groupBy(
        day.alias("day"), "queue_id", "agent_id", "file"
    ).agg(
        *build_aggregates("calls_count", "talk_sum"),
        F.min("ended_at").alias("earliest"),
        F.max("ended_at").alias("latest"),
        count_if(utc_day("created_at") > day).alias("late"),
    )
    return partial_totals.groupBy("day").agg(
        F.sum("calls_count").alias("calls_count"),
        count_distinct("queue_id").alias("queues"),
        count_distinct("agent_id").alias("agents"),
        F.min("earliest").alias("first_ended_at"),
        F.max("latest").alias("last_ended_at"),
        F.sum("talk_sum").alias("talk_seconds"),
        F.sum("late").alias("late_calls"),
        count_distinct("file").alias("file_count"),
    )


def _first_in_cell(grouping_set: frozenset[str]) -> str:
    """Build SQL for the grouping set's ``first_in`` bit, set unless the previous row is in the same cube cell."""
    grouping_id = sum(
        bit for name, bit in _CUBE_BITS.items() if name not in grouping_set
    )
    change_conditions = [
        f"{name} IS DISTINCT FROM before.{name}"
        for name in CUBE_DIMENSIONS
        if name in grouping_set
    ]
    return f"shiftleft(int({' OR '.join(['before IS NULL', *change_conditions])}), {grouping_id})"


def _mark_first_rows(per_caller: DataFrame) -> DataFrame:
    """Flag one row per caller and cube cell in the ``first_in`` bitmask, indexed by grouping id.

    When a cell's dimensions are a prefix of the sort order, its rows are contiguous, so only the first
    differs from the previous row in those dimensions.
    """
    # Phone numbers have common prefixes, so sorting by their hash first is faster.
    caller_window = Window.partitionBy("number_hash", "customer_phone")
    flagged = per_caller.repartition("customer_phone").withColumns(
        {"number_hash": F.hash("customer_phone"), "first_in": lit(0)}
    )
    # Use one sort order per grouping set, since orders that share a prefix may disagree on a cell's first row.
    order_by_dims = {
        frozenset(order[:size]): order
        for order in _CUBE_SORT_ORDERS
        for size in range(len(order) + 1)
    }
    for order in _CUBE_SORT_ORDERS:
        flag_exprs = [
            _first_in_cell(dims)
            for dims, assigned_order in order_by_dims.items()
            if assigned_order == order
        ]
        flagged = flagged.withColumn(
            "before", lag(struct(*order)).over(caller_window.orderBy(*order))
        )
        flagged = flagged.withColumn(
            "first_in", expr(" | ".join(["first_in", *flag_exprs]))
        )
    return flagged.drop("number_hash", "before")


def outcome_cube(calls: DataFrame) -> DataFrame:
    """Compute a cube of call counts, exact distinct callers and average times over the four outcome dimensions.

    ``rolled_up`` is the grouping id: one bit per dimension, set when that dimension is rolled up. Calls are
    pre-aggregated by phone number and outcome. Each number is counted in only one row per cell, making caller
    counts additive, so the sixteen grouping sets are built from one row per outcome at any caller cardinality.
    """
    kpi_names = ("avg_wait_seconds", "avg_handle_time")
    agg_names = get_required_aggregates(kpi_names)
    cell_keys = ["rolled_up", *CUBE_DIMENSIONS]
    caller_counts = [
        expr(f"count_if({HAS_PHONE_NUMBER} AND getbit(first_in, {bit}) = 1)")
        for bit in range(_GRAND_TOTAL_GROUPING_ID + 1)
    ]

    per_caller = calls.groupBy("customer_phone", *CUBE_DIMENSIONS).agg(
        *build_aggregates(*agg_names)
    )
    grouping_set_rows = (
        _mark_first_rows(per_caller)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*sum_aggregates(*agg_names), array(*caller_counts).alias("by_subset"))
        .select(
            *CUBE_DIMENSIONS,
            *agg_names,
            posexplode("by_subset").alias("rolled_up", "callers"),
        )
        .withColumns(
            {
                name: expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in _CUBE_BITS.items()
            }
        )
    )
    cells = grouping_set_rows.groupBy(*cell_keys).agg(
        *sum_aggregates(*agg_names, "callers")
    )
    return cells.select(*cell_keys, "calls_count", "callers", *kpi_columns(*kpi_names))
