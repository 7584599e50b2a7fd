"""Publish the dashboard documents as static JSON files that any web server can serve."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get_json_object, lit

from ringmeter.plans import dashboard, serving
from ringmeter.sources.files import FileSystem
from ringmeter.sources.listings import publish_listing, read_listing
from ringmeter.sources.scratch import materialize_checkpoint
from ringmeter.sources.store import Store

# Maps each listing document to its source table and transform.
DIRECTORIES = {
    "agent_directory": ("agents", serving.active_agents),
    "queue_list": ("queues", serving.active_queues),
    "recent_metrics": ("global_metrics", serving.recent_overall),
}


def refresh(metrics: DataFrame, agents: DataFrame, folder: str) -> DataFrame:
    """Write ``<document>.json`` into ``folder`` for all four documents, and return them.

    ``metrics`` is backed by a single file listing, so all documents reflect the same snapshot. Executors write
    to a staging directory, then each document is replaced atomically, so readers never see a partial file.
    """
    staging_dir = f"{folder}/_drafts-{uuid.uuid4().hex}"
    documents = materialize_checkpoint(
        dashboard.build_documents(serving.LatestRuns(metrics), agents)
    )
    documents.select("document", "body").write.partitionBy("document").text(staging_dir)

    fs = FileSystem(metrics.sparkSession, folder)
    for document in dashboard.DOCUMENTS:
        (part_file,) = fs.names(f"{staging_dir}/document={document}", "part-*")
        fs.publish_over(
            f"{staging_dir}/document={document}/{part_file}",
            f"{folder}/{document}.json",
        )
    fs.discard_own(staging_dir)
    return documents


def refresh_directory(document: str, table: DataFrame, folder: str) -> None:
    """Publish one of ``DIRECTORIES`` from its source table as JSON Lines, in any number of files."""
    _, transform = DIRECTORIES[document]
    publish_listing(transform(table), folder, document)


def read_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published entries of all ``DIRECTORIES``, each with its document, position and id."""
    id_columns = [
        get_json_object("entry", f"$.{key}") for key in ("agent_id", "queue_id", "id")
    ]
    entries = [
        read_listing(spark, folder, document).select(
            lit(document).alias("document"),
            "position",
            coalesce(*id_columns).alias("entry_id"),
            "entry",
        )
        for document in DIRECTORIES
    ]
    return reduce(DataFrame.union, entries)


def refresh_all(
    store: Store, folder: str, published: dict[str, int] | None = None
) -> None:
    """Publish every document from a store that may have concurrent writers.

    ``published`` tracks table versions between invocations so that unchanged listings are skipped.
    """
    published = {} if published is None else published
    store.reading(["global_metrics", "agents"], partial(refresh, folder=folder))
    for document, (table, _) in DIRECTORIES.items():
        if published.get(table) != (version := store.table(table).version):
            store.reading([table], partial(refresh_directory, document, folder=folder))
            published[table] = version
