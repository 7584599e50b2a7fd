"""Batch and streaming queue reports: totals, service levels, peaks and staffing."""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.jobs import daily
from ringmeter.plans import service_levels, staffing, totals
from ringmeter.queries.workspace import Workspace
from ringmeter.sources.inputs import read_tables
from ringmeter.streaming import windows


def daily_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten KPIs per day and queue, with subtotals per day and per queue and a grand total.

    A null day or queue marks a total. Totals are aggregated directly from the calls, not by averaging averages.
    """
    return totals.kpi_rollup(*read_tables(spark, data_dir, "calls"))


def daily_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each day's newly stored calls into the totals per day and queue.

    Calls are grouped by end date, so a late-arriving call updates an earlier day's row.
    """
    workspace = Workspace(spark, data_dir)
    return (
        daily.merge_daily_totals(workspace.inputs.read("calls"), workspace.output)
        .read()
        .drop("parts")
    )


def calls_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all calls partitioned by day and return a manifest derived from the written files.

    Returns one row per day with control totals. Each partition can be read or overwritten independently.
    """
    workspace = Workspace(spark, data_dir)
    return daily.archive_calls(workspace.inputs.read("calls"), workspace.output)


def call_outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and callers for every combination of queue, call type, status and disconnect reason.

    Precomputes exact distinct caller counts for drill-downs, because distinct counts cannot be summed from
    finer-grained rows.
    """
    return totals.outcome_cube(*read_tables(spark, data_dir, "calls"))


def queue_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each queue's half-hour intervals, including empty ones, with the day's cumulative service level.

    Returns 48 rows per queue and day on which any call ended.
    """
    return service_levels.interval_report(
        *read_tables(spark, data_dir, "calls", "queues")
    )


def sla_by_queue_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the service level under each queue's own SLA threshold with the sender-reported service level.

    Returns one row per day and queue. Senders use one fixed threshold, which over- or understates most queues.
    """
    return service_levels.compare_to_queue_targets(
        *read_tables(spark, data_dir, "calls", "queues")
    )


def sla_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which a queue's service level was below 60 percent.

    Returns one row per sequence of consecutive ten-minute intervals in breach. An interval with no calls ends it.
    """
    return service_levels.breach_episodes(*read_tables(spark, data_dir, "calls"))


def queue_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak of concurrent calls, per queue and for the whole centre.

    Returns one row per queue and hour in which a call starts, with the time the peak was first reached. Use
    this to plan phone line capacity.
    """
    return service_levels.peak_concurrency(*read_tables(spark, data_dir, "calls"))


def queue_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a queue's call volume is unusually high for the time of day.

    Returns one row per queue and hour that is more than five median absolute deviations above the median.
    """
    return service_levels.volume_anomalies(*read_tables(spark, data_dir, "calls"))


def staffing_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agents required per queue and half hour for a service level of 80 percent.

    Returns one row per queue and half hour with inbound calls. Uses Erlang C with the queue's own SLA
    threshold and handle time.
    """
    return staffing.requirement(*read_tables(spark, data_dir, "calls", "queues"))


def shared_agent_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's pools: the connected components of queues and the agents who served them.

    Returns one row per day and pool member. Queues in the same pool cannot be staffed independently.
    """
    return staffing.shared_pools(*read_tables(spark, data_dir, "calls"))


def stream_queue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each queue's two- and ten-minute window metrics by call end time, updating them as calls arrive.

    Returns one row per window and queue with calls. Windows start at every even minute, and late calls are
    never dropped.
    """
    workspace = Workspace(spark, data_dir)
    windows.start_queue_windows(
        workspace.inputs.stream("calls"), workspace.output, workspace.checkpoint
    ).awaitTermination()
    return (
        windows.queue_windows_table(spark, workspace.output)
        .read()
        .select(*windows.QUEUE_WINDOWS.names)
    )


def stream_closed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream final two-minute metrics from raw events, published after a ten-minute grace period.

    Returns one row per closed interval and queue. Rows are never updated; later events are set aside.
    """
    workspace = Workspace(spark, data_dir)
    events = workspace.inputs.stream("call_events")
    agents, queues = read_tables(spark, data_dir, "agents", "queues")
    windows.start_closed_intervals(
        events, agents, queues, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return windows.closed_intervals_table(spark, workspace.output).read()
