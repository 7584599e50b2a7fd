"""Caller reports: call journeys, repeat contacts and customer experience."""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.plans import experience, journeys
from ringmeter.queries.workspace import Workspace
from ringmeter.sources.inputs import read_tables
from ringmeter.streaming import sessions


def observed_first_call_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported first-call resolution with whether the customer called again within a day.

    Returns one row per day and queue, based on completed calls that have a phone number.
    """
    return journeys.observed_resolution(*read_tables(spark, data_dir, "calls"))


def abandoned_call_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each abandoned or voicemail call to the next conversation with that customer.

    The outcome indicates whether the customer redialled or was called back within a day, was lost, or had no
    phone number.
    """
    return journeys.missed_call_recoveries(*read_tables(spark, data_dir, "calls"))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfer destinations and the outcomes of the next call leg.

    Returns one row per source and destination queue. The next leg is the first call with the same phone
    number within ten minutes of the transfer.
    """
    return journeys.transfer_flows(*read_tables(spark, data_dir, "calls"))


def transfer_final_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transferred call to its final leg and compute the customer's total wait time.

    Transfer chains can be any length. ``bounced_back`` flags chains that return to their original queue.
    """
    return journeys.transfer_outcomes(*read_tables(spark, data_dir, "calls"))


def stream_caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's calls with a streaming query.

    Returns one row per phone number and session, showing how many attempts an issue takes. A session ends
    after 30 minutes of inactivity.
    """
    workspace = Workspace(spark, data_dir)
    calls = workspace.inputs.stream("calls")
    sessions.start_caller_sessions(
        calls, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return sessions.read_sessions(spark, workspace.output)


def ivr_path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the IVR funnel: calls that reach each step, exit there, and are later lost or transferred.

    Returns one row per IVR path prefix, with its share of the calls that reached the previous step.
    """
    return experience.ivr_funnel(*read_tables(spark, data_dir, "calls"))


def caller_patience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve per queue: the share of callers still willing to wait at each wait time.

    Returns one row per wait time at which a call was abandoned. Answered calls are treated as right-censored.
    """
    return experience.wait_survival_curve(*read_tables(spark, data_dir, "calls"))


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wait time, hold time, talk time and sentiment with customer ratings.

    Returns the correlation and regression slope per queue and factor. Rows with a null queue cover all calls.
    """
    return experience.rating_correlations(*read_tables(spark, data_dir, "calls"))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait and handle times per day and queue, which averages can hide.

    A null day or queue marks a rollup row. Percentiles are observed values, without interpolation.
    """
    return experience.time_percentiles(*read_tables(spark, data_dir, "calls"))


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers for each day and its trailing week, per queue and overall.

    The estimates come from sketches with a standard error below one percent.
    """
    return experience.distinct_callers(*read_tables(spark, data_dir, "calls"))


def approx_frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter phone numbers in the event log, such as switchboards, with estimated counts.

    Every number that accounts for at least 0.1% of events is included.
    """
    return experience.frequent_callers(*read_tables(spark, data_dir, "call_events"))
