"""Time-based train/test split, so that models are evaluated on unseen calls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ringmeter.functions.clock import get_max_timestamp


def split(
    calls: DataFrame, holdout_period: timedelta = timedelta(hours=48)
) -> tuple[DataFrame, DataFrame]:
    """Split calls by start time into (train, test); test begins ``holdout_period`` before the latest ``created_at``."""
    max_created_at = get_max_timestamp(calls, "created_at")
    is_holdout = (
        col("started_at") >= max_created_at - holdout_period
        if max_created_at
        else lit(False)
    )
    return calls.filter(~is_holdout), calls.filter(is_holdout)
