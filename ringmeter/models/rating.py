"""Customer rating prediction for completed calls, many of which are left unrated."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ringmeter.schemas import RATING_RANGE

_FEATURES = {
    "sentiment": "coalesce(sentiment_score, 0)",
    "unscored": "double(sentiment_score IS NULL)",
    "log_wait": "log1p(greatest(wait_seconds, 0))",
    "log_hold": "log1p(greatest(hold_seconds, 0))",
    "log_talk": "log1p(greatest(talk_seconds, 0))",
    "resolved": "double(is_first_call_resolution IS TRUE)",
    "in_time": "double(sla_met IS TRUE)",
}


def _with_features(calls: DataFrame) -> DataFrame:
    features_df = calls.withColumns(
        {name: expr(sql) for name, sql in _FEATURES.items()}
    )
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        features_df
    )


def fit(calls: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on rated, completed calls in a single pass."""
    rated_calls = calls.filter("status = 'completed' AND customer_rating IS NOT NULL")
    # Add one synthetic row with default features and the midpoint rating, so fitting works even with no ratings.
    midpoint_rating = lit(sum(RATING_RANGE) // 2).alias("customer_rating")
    prior = calls.sparkSession.range(1, numPartitions=1).select(midpoint_rating)
    training_df = _with_features(
        rated_calls.unionByName(prior, allowMissingColumns=True)
    )
    return LinearRegression(
        labelCol="customer_rating", solver="normal", regParam=1e-3
    ).fit(training_df)


def score(model: LinearRegressionModel, calls: DataFrame) -> DataFrame:
    """Return each completed call's actual rating, if any, and its prediction clamped to the rating range."""
    min_rating, max_rating = RATING_RANGE
    clamped_rating = (
        f"least(greatest(prediction, {min_rating}), {max_rating}) AS predicted_rating"
    )
    predictions = model.transform(_with_features(calls.filter("status = 'completed'")))
    return predictions.selectExpr("call_id", "customer_rating", clamped_rating)
