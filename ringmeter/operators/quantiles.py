"""Exact per-group quantiles from value counts, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ringmeter.operators.scan import RunningAggregate, with_running_aggregates


def nearest_rank_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    percentiles: Mapping[str, int],
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return any ``extra_aggregates`` and the values at rank ceil(n * percentile / 100) for each key with n values.

    ``histogram`` has one row per key and ``value``, with its ``count``. ``block_id`` buckets the values into
    ascending ranges. ``percentiles`` maps each output column name to its percentile.
    """
    counts = {
        "through": RunningAggregate("sum", "count", "through"),
        "above": RunningAggregate("sum", "count", "after"),
    }
    cumulative = with_running_aggregates(histogram, keys, ["value"], counts, block_id)
    quantiles = [
        expr(
            f"min(value) FILTER (WHERE through * 100 >= total * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    with_totals = cumulative.withColumn("total", expr("through + coalesce(above, 0)"))
    return with_totals.groupBy(*keys).agg(*extra_aggregates, *quantiles)
