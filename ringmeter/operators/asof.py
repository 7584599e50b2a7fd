"""As-of joins that match each row to its nearest record by key, without generating all candidate pairs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ringmeter.functions.clock import shift_timestamp, interval_index
from ringmeter.operators.hot_keys import with_skew_aware_running_aggregates
from ringmeter.operators.keyed import left_join_null_safe
from ringmeter.operators.scan import RunningAggregate


def _asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Sequence[str],
    right_order: Sequence[str],
    output_col: str,
    looking_ahead: bool,
) -> DataFrame:
    """Union both sides into one timeline per key, then forward-fill or backfill the nearest right record."""
    record_cols = [
        *right_order,
        *(column for column in right.columns if column not in (key, *right_order)),
    ]
    aligned_cols = [
        col(column).alias(alias) for column, alias in zip(right_order, left_order)
    ]
    timeline = left.withColumn("_is_row", lit(True)).unionByName(
        right.filter(f"{key} IS NOT NULL").select(
            key, *aligned_cols, struct(*record_cols).alias("_record")
        ),
        allowMissingColumns=True,
    )
    nearest = (
        RunningAggregate("min", "_record", "after")
        if looking_ahead
        else RunningAggregate("max", "_record", "before")
    )
    # On ties, right records sort before left rows because their _is_row flag is null.
    filled = with_skew_aware_running_aggregates(
        timeline, key, [*left_order, "_is_row"], {output_col: nearest}
    )
    return filled.filter("_is_row").select(*left.columns, output_col)


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Sequence[str],
    right_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``: the first ``right`` record with the same key strictly after each ``left`` row.

    ``right_order`` is a timestamp followed by tie-breakers. ``left_order`` corresponds to a prefix of it.
    """
    return _asof_join(
        left, right, key, left_order, right_order, output_col, looking_ahead=True
    )


def asof_join_backward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``: the key's last record by ``right_order`` at or before ``left_time_col``."""
    return _asof_join(
        left, right, key, [left_time_col], right_order, output_col, looking_ahead=False
    )


def anti_join_within(
    left: DataFrame, right: DataFrame, key: str, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Return the ``left`` rows that have no strictly later ``right`` record with the same key within ``tolerance``.

    With time bucketed into slots of that length, only two records matter: the last in the row's own slot
    and the first in the next. ``right`` is therefore aggregated per slot, which avoids sorting by time.
    """
    slot = interval_index(time_col, tolerance)
    slot_bounds = (
        right.filter(f"{key} IS NOT NULL")
        .withColumn("_slot", slot)
        .selectExpr(
            key,
            f"stack(2, _slot, {time_col}, NULL, _slot - 1, NULL, {time_col}) AS (_slot, own, next)",
        )
        .groupBy(key, "_slot")
        .agg(F.max("own").alias("_last_in_slot"), F.min("next").alias("_first_in_next"))
    )
    has_match = (col("_last_in_slot") > col(time_col)) | (
        col("_first_in_next") <= shift_timestamp(time_col, tolerance)
    )
    joined = left_join_null_safe(
        left.withColumn("_slot", slot), slot_bounds, [key, "_slot"]
    )
    return joined.filter(~has_match.eqNullSafe(True)).select(*left.columns)
