"""Running sums, minima and maxima per key, as a parallel prefix scan for keys too large for one task.

A plain window sorts all rows of a key in one task. Here each key is split into ordered blocks, such as hours.
Each block is scanned independently, seeded with a prefix row that aggregates the blocks before it in scan order.
The only window over a whole key runs on one row per block.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression ``value`` over the window frame given by ``rows``.

    The frame covers the rows before, through (up to and including) or after the current row.
    Nulls are ignored, and an empty frame yields null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    rows: Literal["before", "through", "after"]


def _over_clause(
    keys: Sequence[str],
    order_by: Sequence[str],
    frame: str,
    leading: Sequence[str] = (),
) -> str:
    # Express "after" as a preceding frame in reverse order, since Spark recomputes a following frame for every row.
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ordering = ", ".join(
        [*leading, *(f"{name} DESC" if frame == "after" else name for name in order_by)]
    )
    frame_end = "CURRENT ROW" if frame == "through" else "1 PRECEDING"
    return f"OVER ({partition_clause} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _block_prefix_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one row per key and block, aggregating the blocks that precede it in scan order."""
    total_exprs, prefix_exprs = [], []
    for name, (function, _, frame) in aggregates.items():
        block_window = _over_clause(
            keys, ["_block"], "after" if frame == "after" else "before"
        )
        total_exprs.append(expr(f"{function}(_{name}) AS _{name}"))
        prefix_exprs.append(f"{function}(_{name}) {block_window} AS _{name}")
    block_totals = df.groupBy("_block", *keys).agg(*total_exprs)
    return block_totals.selectExpr(*keys, "_block", *prefix_exprs, "false AS _is_given")


def _union_prefix_aggregates(
    df: DataFrame,
    prefixes: DataFrame,
    keys: Sequence[str],
    value_cols: Mapping[str, Column],
    tasks: int | None,
) -> DataFrame:
    """Add ``value_cols`` to ``df`` and union it with ``prefixes``, which already has those columns."""
    if tasks is None:
        return df.withColumns(value_cols).unionByName(
            prefixes, allowMissingColumns=True
        )
    merged_cols = {
        name: when(col("_is_given"), value).otherwise(col(name))
        for name, value in value_cols.items()
    }
    unioned = df.unionByName(prefixes, allowMissingColumns=True)
    return unioned.repartition(tasks, *keys, merged_cols["_block"]).withColumns(
        merged_cols
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    block_id: Column | None = None,
    is_split: Column | str = "true",
    totals_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates per key, in ascending order of the ``order_by`` columns.

    ``block_id`` must be non-decreasing in that order; if omitted, each key is scanned in one task. The input is
    shuffled once, and rows matching ``is_split`` are read twice. Any other key must consist of a single block.

    Two options reduce the cost of splitting. ``totals_from`` replaces the second read, and must yield the same
    aggregates per key and block. ``tasks`` defers computing the value columns until after the shuffle and sets
    the partition count, since Spark would otherwise pack more of the narrower rows into each task.
    """
    value_cols = {
        f"_{name}": expr(aggregate.value) for name, aggregate in aggregates.items()
    }
    flagged = df.withColumn("_is_given", lit(True))
    if block_id is None:
        scan_df, partition_cols = flagged.withColumns(value_cols), keys
    else:
        value_cols, partition_cols = value_cols | {"_block": block_id}, [
            *keys,
            "_block",
        ]
        totals_input = (df if totals_from is None else totals_from).withColumns(
            value_cols
        )
        scan_df = _union_prefix_aggregates(
            flagged,
            _block_prefix_aggregates(totals_input.filter(is_split), keys, aggregates),
            keys,
            value_cols,
            tasks,
        )

    window_exprs = [
        f"{function}(_{name}) {_over_clause(['_hash', *partition_cols], order_by, frame, leading=['_is_given'])} AS {name}"
        for name, (function, _, frame) in aggregates.items()
    ]
    return (
        # Sort by a hash first: Spark compares an 8-byte sort prefix, and phone numbers share their leading bytes.
        scan_df.withColumn("_hash", xxhash64(*partition_cols))
        .selectExpr(*df.columns, *window_exprs, "_is_given")
        .filter("_is_given")
        .drop("_is_given")
    )
