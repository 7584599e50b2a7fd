"""Dashboard datasets: JSON documents, the KPI grid, queue cards and the status chart."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from ringmeter.functions import display
from ringmeter.functions.clock import format_rfc3339
from ringmeter.functions.measures import OVERALL_KPIS, QUEUE_KPIS, percent
from ringmeter.plans import serving
from ringmeter.schemas import TIMESTAMP
from ringmeter.settings import DEFAULT_RUNS, WINDOWS

DOCUMENTS = ("latest", "queues", "status_distribution", "top_agents")


def kpi_grid(runs: serving.LatestRuns) -> DataFrame:
    """Pivot the ten overall KPIs by time window, returning raw values and display text."""
    latest = serving.latest_overall(runs).filter(col("name").isin(*OVERALL_KPIS))
    pivoted = latest.groupBy("name").pivot("time_window", list(WINDOWS)).max("value")
    values = pivoted.withColumnsRenamed({label: f"value_{label}" for label in WINDOWS})
    kpi_names = runs.metrics.sparkSession.tvf.posexplode(lit(list(OVERALL_KPIS)))
    grid_rows = kpi_names.selectExpr("pos + 1 AS position", "col AS name")
    text_cols = [
        display.format_metric("name", f"value_{label}").alias(f"text_{label}")
        for label in WINDOWS
    ]
    return grid_rows.join(values, "name", "left").select(
        "position", *values.columns, *text_cols
    )


def queue_cards(runs: serving.LatestRuns) -> DataFrame:
    """Return the latest KPIs per window and queue, rounded for display, with call share and threshold bands."""
    per_queue = serving.latest_per_queue(runs).groupBy("time_window", "queue_id")
    kpis = per_queue.agg(
        *[
            expr(f"coalesce(max(value) FILTER (WHERE name = '{name}'), 0) AS {name}")
            for name in QUEUE_KPIS
        ]
    )
    cards = kpis.withColumns(
        {
            "calls_count": display.round_half_up("calls_count", 0).cast("long"),
            "avg_wait_seconds": display.round_half_up("avg_wait_seconds", 0).cast(
                "long"
            ),
            "sla_percent": display.round_half_up("sla_percent", 1).cast("double"),
            "abandonment_rate": display.round_half_up("abandonment_rate", 1).cast(
                "double"
            ),
            "sla_band": display.sla_band("sla_percent"),
            "abandonment_band": display.abandonment_band("abandonment_rate"),
        }
    )
    with_totals = cards.withColumn(
        "total_calls", expr("sum(calls_count) OVER (PARTITION BY time_window)")
    )
    share = percent("calls_count", "total_calls").alias("share_percent")
    return with_totals.select(
        *kpis.columns, "total_calls", share, "sla_band", "abandonment_band"
    )


def status_chart(
    runs: serving.LatestRuns, labels: Mapping[str, str] = display.STATUS_LABELS
) -> DataFrame:
    """Return one chart slice per status, with its label and a caption such as 'Completed 73%'."""
    slices = serving.status_distribution(runs).withColumn(
        "label", display.map_to_label("status", labels)
    )
    rounded_percent = display.round_half_up("share_percent", 0).cast("string")
    return slices.withColumn(
        "caption", concat("label", lit(" "), rounded_percent, lit("%"))
    )


def _json_object_agg(key_expr: str, value_expr: str) -> str:
    """Build a SQL aggregate that collects a group's rows into a map, to be serialized as a JSON object."""
    return f"map_from_entries(collect_list(struct({key_expr}, {value_expr})))"


def _latest_document(metrics: DataFrame) -> DataFrame:
    per_window = metrics.groupBy("time_window").agg(
        expr(f"{_json_object_agg('name', 'value')} AS figures"),
        count("*").alias("entries"),
        format_rfc3339(F.max("calculated_at")).alias("run_time"),
    )
    # Cast to VARIANT so one map can hold both the numeric values and the timestamp string.
    fields = """map_concat(
        transform_values(map_filter(figures, (k, v) -> k != 'calculated_at'), (k, v) -> CAST(v AS variant)),
        map('calculated_at', CAST(run_time AS variant)))"""
    return per_window.selectExpr(
        "coalesce(sum(entries), 0)",
        f"to_json({_json_object_agg('time_window', fields)})",
    )


def _queues_document(metrics: DataFrame) -> DataFrame:
    per_queue = metrics.groupBy("time_window", "queue_id").agg(
        expr(f"{_json_object_agg('name', 'value')} AS figures"),
        count("*").alias("entries"),
    )
    per_window = per_queue.groupBy("time_window").agg(
        expr(f"{_json_object_agg('queue_id', 'figures')} AS queues"),
        F.sum("entries").alias("entries"),
    )
    return per_window.selectExpr(
        "coalesce(sum(entries), 0)",
        f"to_json({_json_object_agg('time_window', 'queues')})",
    )


def _array_document(df: DataFrame) -> DataFrame:
    fields = ", ".join(name for name in df.columns if name != "position")
    sorted_items = (
        f"sort_array(collect_list(struct(position, struct({fields}) AS item))).item"
    )
    return df.selectExpr(
        "count(1)", f"if(count(1) = 0, 'null', to_json({sorted_items}))"
    )


def build_documents(runs: serving.LatestRuns, agents: DataFrame) -> DataFrame:
    """Build the four JSON documents for a dashboard refresh. Each contains one run per window and no history."""
    bodies = (
        _latest_document(serving.latest_overall(runs)),
        _queues_document(serving.latest_per_queue(runs)),
        _array_document(serving.status_distribution(runs).drop("share_percent")),
        _array_document(serving.top_agents(runs, agents)),
    )
    documents = [
        body.toDF("entries", "body").withColumn("document", lit(name))
        for name, body in zip(DOCUMENTS, bodies)
    ]
    run_at = (
        lit(runs.times.get(DEFAULT_RUNS.detail_window)).cast(TIMESTAMP).alias("run_at")
    )
    return reduce(DataFrame.union, documents).select(
        "document", run_at, "entries", "body"
    )
