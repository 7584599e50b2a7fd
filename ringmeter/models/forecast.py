"""Day-ahead forecast of inbound calls per queue and hour, based on the preceding days.

The forecast is the centre's median daily volume for the day type (weekday or weekend), times the queue's share
of calls, times its hourly seasonality. For low-volume queues, seasonality shrinks towards the centre-wide profile.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    weekday,
    when,
)

from ringmeter.functions.clock import (
    DAY,
    HOUR,
    floor_to,
    timestamp_sequence,
    utc_day,
    utc_hour_of_day,
)
from ringmeter.functions.measures import IS_INBOUND
from ringmeter.sources.scratch import materialize_checkpoint

# Call count at which a queue's own hourly profile and the centre-wide profile have equal weight.
SEASONALITY_SHRINKAGE = 2000
SATURDAY = 5


def forecast_day_ahead(calls: DataFrame, day_start: datetime) -> DataFrame:
    """Return actual and forecast calls per known queue and hour for the UTC day starting at ``day_start``."""
    inbound = calls.filter(IS_INBOUND).filter(col("started_at") < day_start + DAY)
    by_queue_hour = inbound.groupBy(
        "queue_id", floor_to("started_at", HOUR).alias("hour_start")
    )
    hourly_counts = materialize_checkpoint(by_queue_hour.agg(count("*").alias("calls")))
    history = hourly_counts.filter(col("hour_start") < day_start)

    daily_counts = history.groupBy(utc_day("hour_start").alias("day")).agg(
        F.sum("calls").alias("calls")
    )
    same_day_type = (weekday("day") >= SATURDAY) == (day_start.weekday() >= SATURDAY)
    volume = daily_counts.agg(
        coalesce(median(when(same_day_type, col("calls"))), median("calls"))
    ).scalar()
    total_calls = history.agg(F.sum("calls")).scalar()

    hour = utc_hour_of_day("hour_start").alias("hour")
    forecast_hours = explode(
        timestamp_sequence(lit(day_start), lit(day_start + DAY - HOUR), HOUR)
    )
    grid = (
        history.select("queue_id")
        .distinct()
        .withColumn("hour_start", forecast_hours)
        .select("*", hour)
    )
    historical_counts = history.groupBy("queue_id", hour).agg(
        F.sum("calls").alias("seen")
    )
    forecast_inputs = (
        grid.join(historical_counts, ["queue_id", "hour"], "left")
        .join(hourly_counts, ["queue_id", "hour_start"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            "sum(seen) OVER (PARTITION BY queue_id) AS in_queue",
            "sum(seen) OVER (PARTITION BY hour) AS in_hour",
        )
        .withColumns({"volume": volume, "total": total_calls})
    )
    seasonality = f"(seen + {SEASONALITY_SHRINKAGE} * in_hour / total) / (in_queue + {SEASONALITY_SHRINKAGE})"
    forecast = f"volume * in_queue / total * {seasonality} AS forecast_calls"
    return forecast_inputs.selectExpr(
        "queue_id", "hour_start", "calls AS actual_calls", forecast
    )
