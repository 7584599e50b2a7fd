"""Customer experience analytics: IVR funnel, wait times, rating drivers and caller counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    product,
    unix_date,
)

from ringmeter.functions.clock import integer_divide, utc_day
from ringmeter.functions.measures import (
    HANDLE_SECONDS,
    HAS_PHONE_NUMBER,
    IS_INBOUND,
    percent,
    sum_aggregates,
    build_aggregates,
)
from ringmeter.operators.frequent import frequent_values
from ringmeter.operators.keyed import left_join_null_safe
from ringmeter.operators.quantiles import nearest_rank_quantiles
from ringmeter.sources.scratch import materialize_checkpoint

RATING_FACTORS = ("wait_seconds", "hold_seconds", "talk_seconds", "sentiment_score")
EPSILON = 1e-12

# 2**15 HyperLogLog registers give a 0.6% standard error with sketches of 16 to 32 KB.
CALLER_SKETCH_BITS = 15


def ivr_funnel(calls: DataFrame) -> DataFrame:
    """Count the calls that reach or exit at each IVR path prefix, along with their outcomes.

    Calls are aggregated per path before paths are exploded. Depth 0 covers all paths and is the parent of depth 1.
    """
    per_path = calls.filter("ivr_path != ''").groupBy("ivr_path")
    steps = materialize_checkpoint(
        per_path.agg(*build_aggregates("calls_count", "abandoned", "transferred"))
        .withColumn("steps", F.expr("size(split(ivr_path, '>'))"))
        .withColumn("depth", F.expr("explode(sequence(0, steps))"))
        .groupBy(F.expr("substring_index(ivr_path, '>', depth) AS prefix"), "depth")
        .agg(
            F.expr("sum(calls_count) AS reached"),
            F.expr("sum(if(depth = steps, calls_count, 0)) AS left_menu"),
            *sum_aggregates("abandoned", "transferred"),
        )
    )
    parents = steps.selectExpr(
        "prefix AS parent", "depth + 1 AS depth", "reached AS parent_reached"
    )
    children = steps.filter("depth > 0").selectExpr(
        "*", "substring_index(prefix, '>', depth - 1) AS parent"
    )
    share = percent("reached", "parent_reached").alias("parent_share_percent")
    return left_join_null_safe(children, parents, ["parent", "depth"]).select(
        *steps.columns, share
    )


def wait_survival_curve(calls: DataFrame) -> DataFrame:
    """Compute each queue's Kaplan-Meier survival curve for inbound calls, at every wait time with an abandonment.

    The window functions run on data pre-aggregated to one row per queue and second of wait time.
    """
    per_wait = calls.filter(f"{IS_INBOUND} AND wait_seconds >= 0").groupBy(
        "queue_id", "wait_seconds"
    )
    queue_window = Window.partitionBy("queue_id")
    survival_factor = F.expr("1 - abandoned / at_risk")
    return (
        per_wait.agg(*build_aggregates("calls_count", "abandoned"))
        .withColumn(
            "at_risk",
            F.sum("calls_count").over(queue_window.orderBy(desc("wait_seconds"))),
        )
        .filter("abandoned > 0")
        .withColumn(
            "still_waiting",
            product(survival_factor).over(queue_window.orderBy("wait_seconds")),
        )
        .select("queue_id", "wait_seconds", "at_risk", "abandoned", "still_waiting")
    )


def rating_correlations(calls: DataFrame) -> DataFrame:
    """Compute the correlation and regression slope of the rating against each factor, per queue and overall."""

    def build_moments(factor: str) -> Column:
        paired_rating = f"if({factor} IS NULL, NULL, customer_rating)"
        return F.expr(
            f"""struct(
                '{factor}' AS factor,
                count({factor}) AS pairs,
                covar_pop({factor}, customer_rating) AS covariance,
                if(min({factor}) < max({factor}), var_pop({factor}), NULL) AS factor_variance,
                if(min({paired_rating}) < max({paired_rating}), var_pop({paired_rating}), NULL) AS rating_variance)"""
        )

    def snap_to_zero(expr: str) -> str:
        return f"if(abs({expr}) < {EPSILON}, 0D, {expr})"

    rated_calls = calls.filter("customer_rating IS NOT NULL")
    per_queue = rated_calls.rollup("queue_id").agg(
        array(*map(build_moments, RATING_FACTORS)).alias("factors")
    )
    return per_queue.select("queue_id", inline("factors")).selectExpr(
        "queue_id",
        "factor",
        "pairs",
        f"{snap_to_zero('try_divide(covariance, sqrt(factor_variance * rating_variance))')} AS correlation",
        f"{snap_to_zero('try_divide(covariance, factor_variance)')} AS slope",
    )


def time_percentiles(calls: DataFrame) -> DataFrame:
    """Compute p50, p90, p99 and maximum wait and handle times per day and queue, per queue, and overall.

    Durations are whole seconds, so an exact histogram is smaller and faster than an approximate sketch.
    """
    keys = ["day", "queue_id", "measure"]
    durations = calls.select(
        utc_day("ended_at").alias("day"),
        "queue_id",
        F.expr(
            f"stack(2, 'wait', bigint(wait_seconds), 'handle', {HANDLE_SECONDS}) AS (measure, value)"
        ),
    )
    grouping_sets = [
        [*level, "measure", "value"]
        for level in (["day", "queue_id"], ["queue_id"], [])
    ]
    base_counts = durations.groupBy(*keys, "value").count()
    histogram = base_counts.groupingSets(grouping_sets, *keys, "value").agg(
        *sum_aggregates("count")
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_seconds": 100}
    calls_count = F.sum("count").alias("calls_count")
    return nearest_rank_quantiles(
        histogram, keys, integer_divide("value", 100_000), percentiles, [calls_count]
    )


def distinct_callers(calls: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct phone numbers, per queue and overall.

    One HyperLogLog sketch is built per day and queue; weekly and overall estimates merge those sketches.
    """
    per_queue = (
        calls.filter(HAS_PHONE_NUMBER)
        .groupBy(utc_day("ended_at").alias("day"), "queue_id")
        .agg(
            *build_aggregates("calls_count"),
            hll_sketch_agg("customer_phone", CALLER_SKETCH_BITS).alias("sketch"),
        )
    )
    daily = per_queue.groupingSets(
        [["day", "queue_id"], ["day"]], "day", "queue_id"
    ).agg(*sum_aggregates("calls_count"), hll_union_agg("sketch").alias("sketch"))
    trailing_week = (
        Window.partitionBy("queue_id").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily.select(
        "day",
        "queue_id",
        "calls_count",
        hll_sketch_estimate("sketch").alias("day_callers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_week)).alias(
            "week_callers"
        ),
    )


def frequent_callers(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return phone numbers that account for at least ``1 / one_in`` of events with a number, with estimated counts."""
    heavy_hitters = frequent_values(
        events.filter(HAS_PHONE_NUMBER), col("customer_phone"), one_in
    )
    return heavy_hitters.toDF("customer_phone", "estimated_events", "total_events")
