"""Train and persist models so that new calls can be scored without retraining."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from ringmeter.models import abandonment, rating, talk_time

MODELS = ("abandonment", "rating", "talk-time")


def train(model_name: str, calls: DataFrame, location: str) -> None:
    """Fit one of ``MODELS`` on ``calls`` and save it to ``location``, which must not already exist."""
    match model_name:
        case "abandonment":
            abandonment.fit(calls).save(location)
        case "rating":
            rating.fit(calls).save(location)
        case "talk-time":
            talk_time.fit(calls).write.parquet(location)
        case _:
            raise ValueError(f"expected one of {', '.join(MODELS)}, got {model_name}")


def score(
    model_name: str, location: str, calls: DataFrame, history: DataFrame
) -> DataFrame:
    """Score ``calls`` with a saved model. ``history`` provides the queue's performance just before each call."""
    match model_name:
        case "abandonment":
            return abandonment.score(PipelineModel.load(location), calls, history)
        case "rating":
            return rating.score(LinearRegressionModel.load(location), calls)
        case "talk-time":
            effects = calls.sparkSession.read.schema(talk_time.EFFECTS_SCHEMA).parquet(
                location
            )
            return talk_time.score(effects, calls)
        case _:
            raise ValueError(f"expected one of {', '.join(MODELS)}, got {model_name}")
