"""Queries that compute metric runs, serve them to the dashboard and audit their history."""

from pyspark.sql import DataFrame, SparkSession

from ringmeter.jobs import analyser
from ringmeter.jobs.dashboard import (
    DIRECTORIES,
    read_directories,
    refresh,
    refresh_directory,
)
from ringmeter.plans import dashboard, run_history, serving
from ringmeter.queries.workspace import Workspace
from ringmeter.schemas import METRIC_RUNS
from ringmeter.sources.inputs import read_tables
from ringmeter.streaming.schedule import start_schedule


def _latest_runs(spark: SparkSession, data_dir: str) -> serving.LatestRuns:
    return serving.LatestRuns(*read_tables(spark, data_dir, "global_metrics"))


def analyser_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one metric run as of the latest ingestion time and append it to the metrics table.

    Returns one row per window, queue and name: ten overall KPIs and four per queue for the last 2 and 10 minutes,
    plus call counts per status and agent for the longer window. Runs older than an hour are then deleted.
    """
    return analyser.run_once(
        Workspace(spark, data_dir).store("calls", "global_metrics")
    )


def analyser_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream calls by ingestion time and return the last hour of scheduled two-minute runs.

    Each run includes only the calls stored by its run time, so a late call never changes an earlier run.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    start_schedule(
        workspace.inputs.stream("calls"), store, workspace.checkpoint
    ).awaitTermination()
    return store.table("global_metrics").read().select(*METRIC_RUNS.names)


def analyser_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two-minute runs over the full history, assigning late calls by their end time.

    A scheduled time has a run if a call ended in the preceding ten minutes. The results are what the
    scheduled runs would have produced with no late data.
    """
    workspace = Workspace(spark, data_dir)
    return analyser.backfill(workspace.inputs.read("calls"), workspace.output).read()


def metrics_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete metric rows more than an hour older than the latest row and return the rest.

    Rows exactly an hour old are retained, and a run is never partially deleted.
    """
    store = Workspace(spark, data_dir).store("global_metrics")
    analyser.delete_expired_metrics(store)
    return store.table("global_metrics").read()


def recent_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent metric rows that have no queue.

    Includes status and agent counts. Within a run, rows are ordered by window, name and id.
    """
    return serving.recent_overall(*read_tables(spark, data_dir, "global_metrics"))


def latest_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall metrics from each window's latest run, or zeros before the first run.

    Returns one row per window and name, including the counts per status and agent.
    """
    return serving.latest_overall(_latest_runs(spark, data_dir))


def latest_queue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-queue metrics from each window's latest run.

    Returns one row per window, queue and name. Queues with no calls in that run are omitted.
    """
    return serving.latest_per_queue(_latest_runs(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of calls per status in the latest ten-minute run.

    Returns one row per status, most frequent first.
    """
    return serving.status_distribution(_latest_runs(spark, data_dir))


def status_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the slices of the dashboard's status chart, with their labels and captions."""
    return dashboard.status_chart(_latest_runs(spark, data_dir))


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents by calls handled in the latest ten-minute run.

    Agents not on the roster are filtered out before the limit is applied. Ties are broken by id.
    """
    return serving.top_agents(
        _latest_runs(spark, data_dir), *read_tables(spark, data_dir, "agents")
    )


def metric_display_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grid of the ten overall KPIs by the two windows, with their display text.

    Always returns ten rows. Values missing from the latest run are shown as a dash.
    """
    return dashboard.kpi_grid(_latest_runs(spark, data_dir))


def queue_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's queue cards: latest metrics, share of calls and quality bands.

    Returns one row per window and queue. Bands are assigned before values are rounded for display.
    """
    return dashboard.queue_cards(_latest_runs(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard once and return the four JSON documents written.

    They contain the latest overall metrics, queues, statuses and top agents, all from the same snapshot of
    the metrics table.
    """
    metrics, agents = read_tables(spark, data_dir, "global_metrics", "agents")
    return refresh(metrics, agents, Workspace(spark, data_dir).output)


def directory_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agent directory, queue list and recent metrics to JSON files and read them back.

    Returns one row per document and entry. The files are JSON Lines, so a dashboard can read them without Spark.
    """
    workspace = Workspace(spark, data_dir)
    for document, (table, _) in DIRECTORIES.items():
        refresh_directory(document, workspace.inputs.read(table), workspace.output)
    return read_directories(spark, workspace.output)


def metric_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored run is complete and that its queue and status counts sum to its total calls.

    Returns one row per run time and window, with a list of findings that is empty for a valid run.
    """
    return run_history.audit_runs(*read_tables(spark, data_dir, "global_metrics"))


def restored_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a copy of the metrics table for truncated, duplicated or altered runs.

    Returns one row per run time and window. Such runs can satisfy every constraint, so a restore would load them.
    """
    return run_history.audit_runs(*read_tables(spark, data_dir, "restored_metrics"))


def metric_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored metric's delta between consecutive runs and report missed runs.

    Returns one row per run, window, queue and name. A metric is compared only with the immediately preceding run.
    """
    return run_history.run_deltas(*read_tables(spark, data_dir, "global_metrics"))


def dashboard_read_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the overall metrics shown at each dashboard refresh, with their staleness.

    Returns one row per two-minute read, window and KPI: a point-in-time view of what a supervisor could see.
    """
    return run_history.replay_reads(*read_tables(spark, data_dir, "global_metrics"))


def late_calls_missed_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calls that scheduled runs missed or counted repeatedly, per day and queue.

    A call is missed if it is stored after its windows have passed, and counted repeatedly if its sender's
    clock is ahead.
    """
    return run_history.calls_missed_by_runs(*read_tables(spark, data_dir, "calls"))
