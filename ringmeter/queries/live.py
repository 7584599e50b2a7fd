"""Live view queries: streaming state, batch replays of the event log, and alerts."""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.functions import clock
from ringmeter.plans import audits, live, live_replay
from ringmeter.queries.workspace import Workspace
from ringmeter.sources.inputs import read_tables
from ringmeter.streaming import alerts
from ringmeter.streaming import live as live_streams


def live_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return the stored live snapshot.

    Returns a single row: the number of agents available, in a call and in wrap-up, plus the wait times,
    service level and abandonment for the five minutes up to the latest arrival.
    """
    workspace = Workspace(spark, data_dir)
    messages = workspace.inputs.stream("topic_messages")
    started_at = clock.now()
    live_streams.start_snapshot(
        messages, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return live_streams.read_snapshot(spark, workspace.output, now=started_at)


def live_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard feed stream and return the last 60 one-second snapshots from its JSON file.

    Returns one row per second up to the latest arrival, numbered from the oldest, with its JSON text. A
    dashboard can read this file and the latest-snapshot file without Spark.
    """
    workspace = Workspace(spark, data_dir)
    live_streams.start_feed(
        workspace.inputs.stream("topic_messages"),
        workspace.output,
        workspace.checkpoint,
    ).awaitTermination()
    return live_streams.read_history(spark, workspace.output)


def stream_agent_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each agent's latest event and state: in a call, in wrap-up or available.

    Returns one row per agent in any event, as of the latest arrival overall, so states expire automatically.
    """
    workspace = Workspace(spark, data_dir)
    events = workspace.inputs.stream("call_events")
    live_streams.start_agent_states(
        events, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return (
        live_streams.agent_states_table(spark, workspace.output)
        .read()
        .select(*live_streams.AGENT_STATES.names)
    )


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for changes in a queue's service level band.

    Returns one row per queue and closed five-minute interval whose band differs from the queue's previous one.
    """
    workspace = Workspace(spark, data_dir)
    events = workspace.inputs.stream("call_events")
    alerts.start_band_alerts(
        events, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return alerts.band_alerts_table(spark, workspace.output).read()


def stream_overdue_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for callers who abandoned and did not speak to an agent within 30 minutes.

    Returns one row per abandoned event with a phone number whose deadline passed without a conversation.
    """
    workspace = Workspace(spark, data_dir)
    events = workspace.inputs.stream("call_events")
    alerts.start_overdue_callbacks(
        events, workspace.output, workspace.checkpoint
    ).awaitTermination()
    return alerts.overdue_callbacks_table(spark, workspace.output).read()


def live_queue_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active queue's available, in-call and wrap-up agents, with its trailing five-minute metrics.

    Unlike the snapshot, which assumes a fixed headcount, this counts the agents assigned to each queue.
    """
    return live.queue_staffing(
        *read_tables(spark, data_dir, "call_events", "agents", "queues")
    )


def live_rolling_per_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling five-minute metrics as of each arrival.

    Returns one row per distinct arrival time. Duplicate and invalid events are included, as in the live view.
    """
    return live_replay.metrics_per_arrival(*read_tables(spark, data_dir, "call_events"))


def live_snapshot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event log and return every change to the per-second snapshot.

    Returns one row for the first second, and one for each second in which a call's arrival or expiry changes
    a metric.
    """
    return live_replay.snapshot_series(*read_tables(spark, data_dir, "call_events"))


def live_trend_last_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 snapshots with their bands, for the dashboard's rolling chart.

    Returns one row per second up to the latest arrival, numbered from the oldest.
    """
    return live_replay.recent_trend(*read_tables(spark, data_dir, "call_events"))


def live_snapshot_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which polls read each snapshot, given its 30-second TTL.

    Returns one row per snapshot read at least once by a client polling every second. The dashboard is blank
    from a snapshot's expiry until the next snapshot.
    """
    return live_replay.snapshot_reads(*read_tables(spark, data_dir, "call_events"))


def live_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between live and historical metrics per five-minute interval.

    Live metrics count every row by arrival time; historical metrics count each valid call once, by end time.
    """
    return audits.live_versus_history(
        *read_tables(spark, data_dir, "call_events", "agents", "queues")
    )
