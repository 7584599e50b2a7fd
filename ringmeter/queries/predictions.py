"""Queries that train models on earlier calls and return holdout predictions alongside the actual values.

The holdout set contains the calls that start within the 48 hours before the latest ingestion time, or after it.
"""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.functions.clock import DAY, EPOCH, get_max_timestamp, midnight
from ringmeter.jobs import models
from ringmeter.models import agent_styles, forecast, holdout, rating, talk_time
from ringmeter.queries.workspace import Workspace
from ringmeter.sources.inputs import read_tables


def abandonment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an abandonment risk model, then score the inbound calls in the holdout set.

    Features use only what is known when a call enters its queue, so the score could trigger a callback offer.
    """
    workspace = Workspace(spark, data_dir)
    calls = workspace.inputs.read("calls")
    train_df, holdout_df = holdout.split(calls)
    models.train("abandonment", train_df, workspace.output)
    return models.score("abandonment", workspace.output, holdout_df, history=calls)


def customer_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the customer rating of completed calls in the holdout set, whether rated or not.

    Most customers leave no rating; this gives every call a predicted value from 1 to 5.
    """
    train_df, holdout_df = holdout.split(*read_tables(spark, data_dir, "calls"))
    return rating.score(rating.fit(train_df), holdout_df)


def talk_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a talk time model, then score the conversations in the holdout set.

    Features use only what is known when the agent answers, so predictions could feed wait time announcements.
    """
    workspace = Workspace(spark, data_dir)
    train_df, holdout_df = holdout.split(workspace.inputs.read("calls"))
    models.train("talk-time", train_df, workspace.output)
    return models.score(
        "talk-time",
        workspace.output,
        holdout_df.filter(talk_time.IS_CONVERSATION),
        history=train_df,
    )


def call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast inbound calls per queue and hour for the last complete day, using the preceding days.

    Returns 24 rows for every queue with earlier calls, each with the forecast and the actual call count.
    """
    (calls,) = read_tables(spark, data_dir, "calls")
    max_created_at = get_max_timestamp(calls, "created_at") or EPOCH
    return forecast.forecast_day_ahead(calls, midnight(max_created_at.date()) - DAY)


def agent_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four working styles by talk time, hold time and sentiment.

    Returns one row per agent with at least ten handled calls. Cluster ids are arbitrary.
    """
    return agent_styles.cluster_agents(*read_tables(spark, data_dir, "calls"))
