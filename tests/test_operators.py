"""Tests comparing the generic operators with brute-force results on skewed data (one key has about half the rows)."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id, unix_micros

from ringmeter.operators.asof import (
    anti_join_within,
    asof_join_backward,
    asof_join_forward,
)
from ringmeter.operators.frequent import frequent_values
from ringmeter.operators.graphs import connected_components, resolve_chains
from ringmeter.operators.hot_keys import (
    HOT_KEY_THRESHOLD_CONF,
    with_skew_aware_running_aggregates,
)
from ringmeter.operators.keyed import left_join_null_safe, with_row_number
from ringmeter.operators.quantiles import nearest_rank_quantiles
from ringmeter.operators.scan import RunningAggregate, with_running_aggregates
from ringmeter.operators.trailing import rolling_aggregate
from tests.compare import records, collect_tuples
from tests.rows import at

MANY_TASKS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def generate_skewed_rows(seed, count=400):
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot"] * 12 + [None, *"abcdefghijk"]),
            "time": at(
                rng.randrange(12), rng.choice([0, 0, 30]), rng.choice([0, 0, 1, -1])
            ),
            "value": rng.randrange(-5, 50),
        }
        for row_id in range(count)
    ]


def place(row):
    return row["time"], row["id"]


@pytest.mark.parametrize("blocks", ["hot keys", "every instant", "none"])
def test_running_aggregates_are_independent_of_block_partitioning(spark, blocks):
    rows = generate_skewed_rows(1)
    input_df = table(spark, rows)
    aggregates = {
        "total": RunningAggregate("sum", "value", "through"),
        "highest": RunningAggregate("max", "value", "before"),
        "lowest": RunningAggregate("min", "value", "after"),
    }
    if blocks == "hot keys":
        result = records(
            with_skew_aware_running_aggregates(
                input_df, "key", ["time", "id"], aggregates
            )
        )
    else:
        block = unix_micros("time") if blocks == "every instant" else None
        result = records(
            with_running_aggregates(
                input_df, ["key"], ["time", "id"], aggregates, block
            )
        )
    assert sorted(row["id"] for row in result) == list(range(len(rows)))
    for row in result:
        preceding = [
            other["value"]
            for other in rows
            if other["key"] == row["key"] and place(other) < place(row)
        ]
        following = [
            other["value"]
            for other in rows
            if other["key"] == row["key"] and place(other) > place(row)
        ]
        assert row["total"] == sum(preceding) + row["value"]
        assert (row["highest"], row["lowest"]) == (
            max(preceding, default=None),
            min(following, default=None),
        )


def test_asof_joins_match_nearest_record(spark):
    left_rows = generate_skewed_rows(2)
    right_rows = generate_skewed_rows(3, count=150)
    forward_df = asof_join_forward(
        table(spark, left_rows),
        table(spark, right_rows),
        "key",
        ["time"],
        ["time", "id"],
        "next",
    )
    result = records(
        asof_join_backward(
            forward_df,
            table(spark, right_rows),
            "key",
            "time",
            ["time", "id"],
            "latest",
        )
    )
    assert len(result) == len(left_rows)
    for row in result:
        candidates = [
            place(other)
            for other in right_rows
            if row["key"] and other["key"] == row["key"]
        ]
        following = [
            candidate for candidate in candidates if candidate[0] > row["time"]
        ]
        assert (row["next"] and place(row["next"])) == min(following, default=None)
        assert (row["latest"] and place(row["latest"])) == max(
            set(candidates) - set(following), default=None
        )


@pytest.mark.parametrize(
    "within", [timedelta(minutes=1), timedelta(seconds=30), timedelta(seconds=97.5)]
)
def test_anti_join_drops_rows_with_later_match_within_inclusive_bound(spark, within):
    left_rows = generate_skewed_rows(2)
    right_rows = generate_skewed_rows(3, count=30)

    def has_match(row):
        gaps = [
            other["time"] - row["time"]
            for other in right_rows
            if row["key"] and other["key"] == row["key"]
        ]
        return any(timedelta(0) < gap <= within for gap in gaps)

    unmatched_df = anti_join_within(
        table(spark, left_rows), table(spark, right_rows), "key", "time", within
    )
    assert collect_tuples(unmatched_df, "id") == [
        (row["id"],) for row in left_rows if not has_match(row)
    ]


@pytest.mark.parametrize("block", [None, timedelta(seconds=10)])
@pytest.mark.parametrize(
    "span", [timedelta(minutes=5), timedelta(seconds=30), timedelta(seconds=97.5)]
)
def test_rolling_window_excludes_start_and_includes_end(spark, span, block):
    rows = generate_skewed_rows(4)
    aggregated_df = (
        table(spark, rows).groupBy("time").agg(F.sum("value"), F.max("value"))
    )
    expected = []
    for time in sorted({row["time"] for row in rows}):
        values = [row["value"] for row in rows if time - span < row["time"] <= time]
        expected.append((time, sum(values), max(values)))
    per_timestamp_df = aggregated_df.toDF("time", "total", "highest")
    assert (
        collect_tuples(
            rolling_aggregate(
                per_timestamp_df,
                "time",
                span,
                {"total": "sum", "highest": "max"},
                block,
            )
        )
        == expected
    )
    raw_df = table(spark, rows).selectExpr("time", "value AS total", "value AS highest")
    partitioned_df = rolling_aggregate(
        per_timestamp_df,
        "time",
        span,
        {"total": "sum", "highest": "max"},
        block,
        totals_from=raw_df,
        tasks=5,
    )
    assert collect_tuples(partitioned_df) == expected


def test_quantiles_return_exact_nearest_rank_values(spark):
    rows = generate_skewed_rows(5)
    histogram_df = table(spark, rows).groupBy("key", "value").count()
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    for result in records(
        nearest_rank_quantiles(histogram_df, ["key"], expr("value div 7"), percentiles)
    ):
        values = sorted(row["value"] for row in rows if row["key"] == result["key"])
        for name, percentile in percentiles.items():
            assert result[name] == values[-(-len(values) * percentile // 100) - 1]


def test_row_numbers_are_consecutive_across_partitions(spark, configured):
    rows = generate_skewed_rows(6)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = collect_tuples(
            with_row_number(table(spark, rows), ["time", "id"]), "position", "id"
        )
    assert result == list(
        enumerate((row["id"] for row in sorted(rows, key=place)), start=1)
    )


def test_null_safe_left_join_matches_null_keys(spark):
    rows = generate_skewed_rows(7)
    counts = Counter(row["key"] for row in rows)
    input_df = table(spark, rows)
    result = collect_tuples(
        left_join_null_safe(input_df, input_df.groupBy("key").count(), ["key"]),
        "id",
        "count",
    )
    assert result == [(row["id"], counts[row["key"]]) for row in rows]


def test_frequent_values_stay_within_error_bounds_when_sketches_overflow(spark):
    key_expr = expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id > 295500 THEN -2 WHEN id < 3000 THEN -3 ELSE id END"
    )
    input_df = spark.range(300_000, numPartitions=7).select(key_expr.alias("key"))
    estimates = {
        value: estimate
        for value, estimate, _ in collect_tuples(
            frequent_values(input_df, col("key"), one_in=100)
        )
    }
    assert estimates.keys() == {-1, -2}
    assert 100_000 <= estimates[-1] <= 100_750 and 3000 <= estimates[-2] <= 3750


@pytest.mark.parametrize(
    ("hot_rows", "spread_keys"), [(10_000, [(-2,), (-1,)]), (290_000, [])]
)
def test_only_hot_keys_are_split_across_partitions(
    spark, configured, hot_rows, spread_keys
):
    # Key -1 spans several days, key -2 has a single timestamp, and all other keys have few rows.
    input_df = spark.range(300_000, numPartitions=7).selectExpr(
        "id",
        "if(id % 3 = 0, id div 30, -(id % 3)) AS key",
        "timestamp_seconds(if(id % 3 = 2, 5, id)) AS time",
    )
    with configured(MANY_TASKS | {HOT_KEY_THRESHOLD_CONF: str(hot_rows)}):
        running_count_df = with_skew_aware_running_aggregates(
            input_df,
            "key",
            ["time", "id"],
            {"place": RunningAggregate("sum", "1", "through")},
        )
        grouped_by_key = running_count_df.withColumn(
            "task", spark_partition_id()
        ).groupBy("key")
        key_stats_df = grouped_by_key.agg(
            expr("size(collect_set(task)) AS tasks"), F.max("place").alias("last")
        )
        split_key_stats = collect_tuples(key_stats_df.filter("tasks > 1"))
    assert [(key,) for key, _, _ in split_key_stats] == spread_keys
    assert all(
        num_partitions > 12 and final_count == 100_000
        for _, num_partitions, final_count in split_key_stats
    )


def test_asof_join_splits_single_timestamp_hot_key_across_partitions(spark, configured):
    def make_skewed_df(epoch_seconds):
        key_expr = "if(id % 3 = 0, -1, id) AS key"
        time_expr = f"timestamp_seconds({epoch_seconds}) AS time"
        return spark.range(30_000, numPartitions=3).selectExpr(
            "id", key_expr, time_expr
        )

    with configured(MANY_TASKS):
        joined_df = asof_join_forward(
            make_skewed_df(1),
            make_skewed_df(2),
            "key",
            ["time"],
            ["time", "id"],
            "next",
        )
        mismatch_count = count_if(expr("NOT next.id <=> greatest(key, 0)"))
        partition_stats = collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(F.count("*"), mismatch_count)
        )
    assert sum(row_count for _, row_count, _ in partition_stats) == 30_000
    assert all(
        row_count < 30_000 / 8 and not mismatches
        for _, row_count, mismatches in partition_stats
    )


def test_connected_components_of_long_path_star_and_cycle(spark):
    nodes = random.Random(8).sample(range(1000), 90)
    path = nodes[:60]
    star = nodes[60:80]
    cycle = nodes[80:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:2]),
    ]
    roots_df = connected_components(
        table(spark, [{"node": node, "other": other} for node, other in edges])
    )
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_tuples(roots_df) == sorted(expected)


def test_merging_chains_resolve_to_terminal_node(spark):
    successors = {node: node + 1 for node in range(70)} | {
        70: None,
        100: 35,
        101: 35,
        200: None,
    }
    links_df = table(
        spark,
        [
            {"id": node, "onward": successor, "length": 1}
            for node, successor in successors.items()
        ],
    )
    lengths = dict(
        collect_tuples(
            resolve_chains(links_df, "id", {"length": "length + rest.length"}),
            "id",
            "length",
        )
    )
    assert lengths == {node: 71 - node for node in range(71)} | {
        100: 37,
        101: 37,
        200: 1,
    }
