"""The event topic between the intake service and its consumers, backed by Parquet segments or Kafka."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringmeter.schemas import TOPIC_MESSAGES
from ringmeter.sources.files import FileSystem
from ringmeter.sources.readers import stream_files


class Topic(Protocol):
    """A topic of ``schemas.TOPIC_MESSAGES`` rows. Each consumer tracks its offsets in its own checkpoint."""

    def publish(self, messages: DataFrame, segment: str) -> DataFrame:
        """Publish messages and return them as published. ``segment`` identifies the batch if it is retried."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic in a shared directory, with any ``schema``. Each segment is committed atomically and exactly once."""

    spark: SparkSession
    path: str
    schema: StructType = TOPIC_MESSAGES

    def publish(self, messages: DataFrame, segment: str) -> DataFrame:
        """Write the messages to a hidden staging directory, then rename it to ``segment``."""
        fs = FileSystem(self.spark, self.path)
        segment_path = f"{self.path}/{segment}"
        if not fs.exists(segment_path):
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            messages.to(self.schema).write.parquet(staging_path)
            if not fs.publish(staging_path, segment_path):
                fs.discard_own(staging_path)
        return self.spark.read.schema(self.schema).parquet(segment_path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read the topic as a stream. A consumer may start before anything is published.

        Files within a segment are unordered, so each micro-batch reads whole segments.
        """
        fs = FileSystem(self.spark, self.path)
        if not fs.exists(self.path):
            fs.make_folder(self.path)
        return stream_files(self.spark, self.path, self.schema)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Sort keys go in headers, since Kafka's ordering may differ."""
    header_exprs = {
        "arrived_at": "unix_micros(arrived_at)",
        "message_id": "message_id",
        "position": "position",
    }
    headers = ", ".join(
        f"struct('{name}' AS key, binary(string({sql})) AS value)"
        for name, sql in header_exprs.items()
    )
    return messages.selectExpr(
        "binary(message_key) AS key",
        "binary(payload) AS value",
        f"array({headers}) AS headers",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. Missing headers fall back to Kafka's timestamp, offset and partition."""

    def build_header_expr(name: str, data_type: str) -> str:
        return f"try_cast(string(get(filter(headers, each -> each.key = '{name}'), 0).value) AS {data_type})"

    return records.selectExpr(
        f"coalesce({build_header_expr('message_id', 'long')}, offset) AS message_id",
        f"coalesce({build_header_expr('position', 'int')}, partition) AS position",
        f"coalesce(timestamp_micros({build_header_expr('arrived_at', 'long')}), timestamp) AS arrived_at",
        "string(key) AS message_key",
        "string(value) AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once, which is sufficient because the call history deduplicates by call id.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, segment: str) -> DataFrame:
        """Send the messages and wait for all in-sync replicas to acknowledge them. ``segment`` is ignored."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        to_kafka_records(messages).write.format("kafka").options(
            **{**options, **self.options}
        ).save()
        return messages

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "startingOffsets": "earliest",
            **self.options,
        }
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name, includeHeaders=True, **options
        )
        return from_kafka_records(reader.load())


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``location``: a directory, or ``kafka://host:port[,host:port]/name[?option=value]``.

    Query parameters are passed to Spark's Kafka connector as options, such as ``maxOffsetsPerTrigger``.
    """
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location.rstrip("/"))
    url = urlsplit(location)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"expected kafka://host:port/name, got {location}")
    return KafkaTopic(spark, url.netloc, topic_name, dict(parse_qsl(url.query)))
