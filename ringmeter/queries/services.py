"""End-to-end queries that run the services against a shared store."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ringmeter.functions import clock
from ringmeter.queries.workspace import Workspace
from ringmeter.settings import RunSettings
from ringmeter.sources.files import FileSystem
from ringmeter.sources.store import REQUIRED_TABLES
from ringmeter.streaming.services import Deployment, DrainCondition, supervise_services


def intake_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline (requests, topic, validated history, metrics) and return the resulting metric run.

    The run covers both existing and newly ingested calls, as of the latest ingestion time.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store("calls", "agents", "queues")
    return Deployment(
        workspace.inputs.stream("intake_requests"),
        workspace.topic,
        store,
        workspace.checkpoint,
    ).catch_up()


def services_continuous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five services concurrently until the dashboard reflects the request log, and summarise their output.

    The clock advances in real time from the last request's timestamp. The run interval is cut to five seconds.
    """
    workspace = Workspace(spark, data_dir)
    store = workspace.store(*REQUIRED_TABLES)
    initial_version = store.table("calls").version
    max_received_at = clock.get_max_timestamp(
        workspace.inputs.read("intake_requests"), "received_at"
    )
    clock_offset = clock.now() - (max_received_at or clock.now())

    settings = RunSettings(beat=timedelta(seconds=5))
    deployment = Deployment(
        workspace.inputs.stream("intake_requests"),
        workspace.topic,
        store,
        workspace.checkpoint,
        settings,
    )
    services = deployment.services(now=lambda: clock.now() - clock_offset)
    restarts = supervise_services(services, until=DrainCondition(), max_restarts=3)

    folder = deployment.dashboard_folder
    snapshot = spark.read.schema("events_processed long").json(
        f"{folder}/snapshot.json"
    )
    documents = spark.read.text(
        [
            f"{folder}/{name}"
            for name in FileSystem(spark, folder).names(folder, "*.json")
        ]
    )
    outputs = {
        "intake": ("messages published", workspace.topic.read(), "count(1)"),
        "history": (
            "calls stored",
            store.table("calls").read_after(initial_version),
            "count(1)",
        ),
        "live": ("events processed", snapshot, "max(events_processed)"),
        "analyser": (
            "runs retained",
            store.table("global_metrics").read(),
            "count(DISTINCT calculated_at)",
        ),
        "dashboard": ("documents served", documents, "count(1)"),
    }
    summaries = [
        df.agg(lit(service), lit(restarts[service]), lit(label), expr(agg_expr))
        for service, (label, df, agg_expr) in outputs.items()
    ]
    return reduce(DataFrame.union, summaries).toDF(
        "service", "restarts", "output", "amount"
    )
