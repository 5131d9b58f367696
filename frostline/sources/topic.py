"""Message topics: a Kafka topic, or offline a folder with the same row layout.

A topic holds keyless messages whose ``value`` is a reading's JSON payload.
The reader returns the Kafka source layout (``key, value, topic, partition,
offset, timestamp, timestampType``) in both cases, so every downstream job is
the same whether it runs against a broker or a folder.

Offline, a topic is a folder of Parquet files in that layout. Publishing
appends new files and never rewrites old ones; a streaming read of the folder
remembers which files it has absorbed in its checkpoint, which is how a
restarted job picks up only unread messages. Retention is modelled by the
folder holding only the files still retained. Positions are for a broker to
give, so messages published to a folder have neither partition nor offset.

The Kafka paths need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.payload import encode_reading
from frostline.schema import MESSAGE_SCHEMA, READING_COLUMNS


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its connection options."""

    bootstrap_servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FolderTopic:
    """An offline topic: Parquet files in the message layout under ``path``.

    ``path`` may also be a glob (``.../reading_messages.parquet*``) that names
    a single exported file, since a file stream needs a folder or a pattern.
    ``files_per_batch`` caps how many files one micro-batch absorbs.
    """

    path: str
    name: str = "readings"
    files_per_batch: int | None = None


Topic = KafkaTopic | FolderTopic


def read_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest retained message (or the checkpoint)."""
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
        )
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    cap = max_files_per_trigger or topic.files_per_batch
    if cap:
        reader = reader.option("maxFilesPerTrigger", str(cap))
    return reader.parquet(topic.path)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every retained message of the topic, as a batch DataFrame."""
    if isinstance(topic, KafkaTopic):
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic.path)


def publish(readings: DataFrame, topic: Topic) -> None:
    """Append every reading row, repeats included, as one keyless JSON message.

    The payload is :func:`frostline.functions.payload.encode_reading`. Nothing is
    shuffled or read twice, and messages already in the topic stay.
    """
    messages = readings.select(
        F.lit(None).cast("binary").alias("key"), encode_reading(*READING_COLUMNS).alias("value")
    )
    if isinstance(topic, KafkaTopic):
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
        return
    received = {
        "topic": F.lit(topic.name),
        "partition": F.lit(None).cast("int"),
        "offset": F.lit(None).cast("long"),
        "timestamp": F.current_timestamp(),
        "timestampType": F.lit(0),
    }
    append_messages(messages.withColumns(received), topic)


def append_messages(messages: DataFrame, topic: FolderTopic) -> None:
    """Append messages that already carry the full layout (for example a topic export)."""
    messages.select(*[f.name for f in MESSAGE_SCHEMA.fields]).write.mode("append").parquet(topic.path)
