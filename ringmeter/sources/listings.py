"""Large listings in a portable format: JSON Lines part files, plus a manifest that lists them in order.

The manifest ``<name>.json`` is ``{"files": [...]}``, with paths relative to its directory. Each line of a part file is
``{"position": 1, "entry": {...}}``. Each version is written to new files and committed by replacing the manifest.
"""

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, struct, to_json

from ringmeter.functions.clock import RFC_3339_OPTIONS
from ringmeter.sources.files import FileSystem

# Versions written by this run, keyed by manifest path. The previous version is retained for in-flight readers.
_versions: dict[str, list[str]] = defaultdict(list)


def publish_listing(df: DataFrame, folder: str, name: str) -> None:
    """Atomically replace a listing with the rows of ``df``, ordered by ``position``."""
    fs = FileSystem(df.sparkSession, folder)
    manifest_path = f"{folder}/{name}.json"
    version_dir = f"{name}/{uuid.uuid4().hex}"
    entry = struct(*(column for column in df.columns if column != "position")).alias(
        "entry"
    )
    json_line = to_json(
        struct("position", entry), {"ignoreNullFields": "false", **RFC_3339_OPTIONS}
    )
    df.orderBy("position").select(json_line).write.text(
        f"{folder}/{version_dir}", compression="none"
    )

    part_files = sorted(
        fs.names(f"{folder}/{version_dir}", "part-*"),
        key=lambda part: int(part.split("-")[1]),
    )
    fs.replace_json(
        manifest_path, {"files": [f"{version_dir}/{part}" for part in part_files]}
    )
    _versions[manifest_path].append(f"{folder}/{version_dir}")
    if len(_versions[manifest_path]) > 2:
        fs.discard_own(_versions[manifest_path].pop(0))


def read_listing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published listing, returning each ``position`` with its ``entry`` as a JSON string."""
    part_files = FileSystem(spark, folder).read_json(f"{folder}/{name}.json")["files"]
    lines_df = spark.read.text([f"{folder}/{part}" for part in part_files])
    position, entry = (
        regexp_extract("value", r'(?s)^\{"position":(\d+),"entry":(.*)\}\z', n)
        for n in (1, 2)
    )
    return lines_df.select(
        position.cast("long").alias("position"), entry.alias("entry")
    )
