"""Predict the risk that an inbound call is abandoned, using features available when it enters the queue.

The model is a logistic regression on the queue, the hour of day, and the queue-level and centre-wide abandonment
rates in the previous ten-minute slot. Calls in the same queue and slot share these features, so training and
scoring use weighted rows aggregated by queue and slot, regardless of call volume.
"""

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from ringmeter.functions.clock import (
    floor_to,
    shift_timestamp,
    get_time_range,
    utc_hour_of_day,
)
from ringmeter.functions.measures import IS_INBOUND, sum_aggregates, build_aggregates
from ringmeter.operators.keyed import left_join_null_safe, broadcast_if_small
from ringmeter.schemas import max_field_bytes
from ringmeter.sources.scratch import materialize_checkpoint

SLOT = timedelta(minutes=10)

_QUEUE_SLOT_KEYS = ["queue_id", "slot"]
_FEATURES = ["queue_id", "hour", "queue_losses", "centre_losses"]


def _select_inbound_calls(calls: DataFrame) -> DataFrame:
    slot = floor_to("started_at", SLOT).alias("slot")
    abandoned = expr("status = 'abandoned' AS abandoned")
    return calls.filter(IS_INBOUND).select("call_id", "queue_id", slot, abandoned)


def _with_features(queue_slots: DataFrame, history: DataFrame) -> DataFrame:
    # Use the later of start and end so that clock skew cannot leak a call's outcome into its own features.
    feature_slot = shift_timestamp(
        floor_to(greatest("started_at", "ended_at"), SLOT), SLOT
    ).alias("slot")
    queue_stats = materialize_checkpoint(
        history.groupBy("queue_id", feature_slot).agg(
            *build_aggregates("calls_count", "abandoned")
        )
    )
    centre_stats = queue_stats.groupBy("slot").agg(
        *sum_aggregates("calls_count", "abandoned")
    )
    smoothed_rate = "abandoned / (calls_count + 10)"
    return (
        queue_slots.join(
            queue_stats.selectExpr(
                *_QUEUE_SLOT_KEYS, f"{smoothed_rate} AS queue_losses"
            ),
            _QUEUE_SLOT_KEYS,
            "left",
        )
        .join(
            centre_stats.selectExpr("slot", f"{smoothed_rate} AS centre_losses"),
            "slot",
            "left",
        )
        .withColumn("hour", utc_hour_of_day("slot").cast("string"))
    )


def fit(calls: DataFrame) -> PipelineModel:
    """Train a model on inbound calls. Persist it with ``save`` and reload it with ``PipelineModel.load``."""
    label_counts = (
        _select_inbound_calls(calls)
        .groupBy(*_QUEUE_SLOT_KEYS, expr("double(abandoned) AS label"))
        .count()
    )
    # Add-one smoothing: one featureless row per class lets training succeed even on an empty history.
    prior = calls.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    examples = materialize_checkpoint(
        _with_features(label_counts, calls).unionByName(prior, allowMissingColumns=True)
    )
    total_weight = examples.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096)
    regression = LogisticRegression(
        weightCol="count",
        regParam=2 / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, calls: DataFrame, history: DataFrame) -> DataFrame:
    """Predict each inbound call's ``risk``, using only calls in ``history`` that ended before it started."""
    inbound_calls = _select_inbound_calls(calls)
    queue_slots = materialize_checkpoint(
        inbound_calls.select(*_QUEUE_SLOT_KEYS).distinct()
    )
    if slot_range := get_time_range(queue_slots, "slot"):
        lookback_start = slot_range[0] - SLOT
        history = history.filter(
            (col("ended_at") >= lookback_start) | (col("started_at") >= lookback_start)
        )
    predictions = model.transform(_with_features(queue_slots, history))
    risks = materialize_checkpoint(
        predictions.select(
            *_QUEUE_SLOT_KEYS, vector_to_array(col("probability"))[1].alias("risk")
        )
    )
    risks = broadcast_if_small(
        risks, risks.count(), row_bytes=max_field_bytes("queue") + 50
    )
    return left_join_null_safe(inbound_calls, risks, _QUEUE_SLOT_KEYS).select(
        "call_id", "abandoned", "risk"
    )
