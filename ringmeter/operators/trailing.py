"""Sums and maxima over a trailing time span at every instant, in parallel and in linear time."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from ringmeter.functions.clock import shift_timestamp, interval_index
from ringmeter.operators.scan import RunningAggregate, with_running_aggregates

_MERGE_TEMPLATES = {
    "sum": "entered_{0} + coalesce(staying_{0}, 0)",
    "max": "greatest(entered_{0}, staying_{0})",
}


def rolling_aggregate(
    df: DataFrame,
    time_col: str,
    window_size: timedelta,
    aggregates: Mapping[str, str],
    block_size: timedelta | None = None,
    totals_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Replace columns with their aggregate over (t - ``window_size``, t], where t is the row's unique ``time_col``.

    ``aggregates`` maps a column to 'sum' or 'max'. With time bucketed into slots of ``window_size``, the window
    ending at t is a prefix of t's slot plus a suffix of the previous one. Each row therefore emits an entry
    event and, one slot later, an exit event. The window at t holds the rows that have entered in this slot or
    have yet to exit in it. Use ``block_size`` to subdivide slots that have too many rows for one task.

    ``totals_from`` holds the rows that ``df`` was aggregated from. See ``with_running_aggregates`` for details
    on it and ``tasks``.
    """

    def explode_window_events(source: DataFrame) -> DataFrame:
        return (
            source.withColumn("_enters", explode(lit([True, False])))
            .withColumn(
                "_at",
                when(col("_enters"), col(time_col)).otherwise(
                    shift_timestamp(time_col, window_size)
                ),
            )
            .withColumn("_slot", interval_index("_at", window_size))
        )

    partials, result_cols = {}, {}
    for name, function in aggregates.items():
        partials[f"entered_{name}"] = RunningAggregate(
            function, f"if(_enters, {name}, NULL)", "through"
        )
        partials[f"staying_{name}"] = RunningAggregate(
            function, f"if(_enters, NULL, {name})", "after"
        )
        result_cols[name] = expr(_MERGE_TEMPLATES[function].format(name))

    block_id = interval_index("_at", block_size) if block_size else None
    totals_input = None if totals_from is None else explode_window_events(totals_from)
    scanned = with_running_aggregates(
        explode_window_events(df),
        ["_slot"],
        ["_at", "_enters"],
        partials,
        block_id,
        totals_from=totals_input,
        tasks=tasks,
    )
    return (
        scanned.filter("_enters")
        .withColumns({time_col: col("_at"), **result_cols})
        .select(*df.columns)
    )
