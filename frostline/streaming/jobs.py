"""Structured Streaming jobs over the readings topic.

Every job reads the topic from its earliest retained message, decodes the
payloads, and runs with ``availableNow``: it absorbs everything the topic
holds, stops, and resumes from its checkpoint on the next run. The final
stored result does not depend on how the messages were split into
micro-batches.

Sinks and their exactly-once story:

* append to a file-backed table or folder: the file sink's commit log;
* a table holding a complete result (counts, maxima, latest state): each
  micro-batch replaces the table's rows as a whole, so a replayed batch
  rewrites the same content;
* two outputs of one query (readings and quarantine): each micro-batch
  overwrites only its own ``batch`` partition, so a replay replaces, never
  duplicates.

Only :func:`windowed_max_with_watermark` uses a watermark, whose purpose is
bounded state at the price of dropping very late messages; every other job
keeps all data, with state bounded by the number of keys (locations and
hours, sensors, partitions, reading ids) and kept on disk by the RocksDB
state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.payload import decode_payload, decoded_columns, payload_problem
from frostline.functions.timeparse import parse_event_time, utc_day, utc_hour
from frostline.operators.flagship import temperature_sensors
from frostline.plans.tables import (
    append_stream,
    current_table,
    materialize,
    qualified,
    run_to_completion,
    table_exists,
)
from frostline.schema import READING_COLUMNS
from frostline.sources import topic as topics


def decoded_stream(spark: SparkSession, topic: topics.Topic, keep: tuple[str, ...] = ()) -> DataFrame:
    """The topic as a stream of decoded reading rows, plus any message columns in ``keep``."""
    messages = topics.read_stream(spark, topic)
    return messages.select(*keep, *decoded_columns(F.col("value")))


def _replace_each_batch(
    result: DataFrame,
    table: str,
    database: str,
    checkpoint: str,
    comment: str | None = None,
    output_mode: str = "complete",
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    spark = result.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        materialize(transform(batch, batch_id) if transform else batch, table, database, comment)

    query = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    target = qualified(database, table)
    if not table_exists(spark, target):
        materialize(spark.createDataFrame([], result.schema), table, database, comment)
    return current_table(spark, target)


def dedup_ingest(
    spark: SparkSession,
    topic: topics.Topic,
    database: str,
    storage: str,
    table: str = "readings_dedup",
    spread: int = 64,
) -> DataFrame:
    """Store each non-null reading id once, whatever the producer retries or lateness.

    Streaming deduplication keeps every id seen in its state, so an id is
    never stored twice, also across restarts, and no watermark drops late
    ids. It runs in two steps so that the retries of one id never all meet in
    one task: first per (reading_id, salt), the salt a hash of the message's
    position spread over ``spread`` values, then per reading_id, which then
    sees at most ``spread`` rows of any id.
    """
    messages = topics.read_stream(spark, topic)
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(spread)).alias("salt")
    decoded = messages.select(salt, *decoded_columns(F.col("value"))).where(F.col("reading_id").isNotNull())
    once = decoded.dropDuplicates(["reading_id", "salt"]).drop("salt").dropDuplicates(["reading_id"])
    return append_stream(once, table, storage, database, "Readings stored once per reading id")


def hourly_max_by_location(
    spark: SparkSession,
    topic: topics.Topic,
    sensors: DataFrame,
    database: str,
    checkpoint: str,
    table: str = "hourly_max_temperature",
) -> DataFrame:
    """Maintain the hourly maximum temperature per location, late messages included."""
    decoded = decoded_stream(spark, topic).withColumn("event_time", parse_event_time(F.col("timestamp")))
    placed = decoded.where(F.col("event_time").isNotNull()).join(
        temperature_sensors(sensors).select("sensor_id", "location"), "sensor_id"
    )
    result = placed.groupBy("location", utc_hour(F.col("event_time")).alias("window_start")).agg(
        F.max("value").alias("max_temperature")
    )
    return _replace_each_batch(result, table, database, checkpoint, "Hourly maximum temperature per location")


def windowed_max_with_watermark(
    spark: SparkSession,
    topic: topics.Topic,
    sensors: DataFrame,
    database: str,
    storage: str,
    delay: str = "2 hours",
    table: str = "hourly_max_temperature_final",
    ahead: str = "1 hour",
) -> DataFrame:
    """Hourly maximum per location with bounded state: windows close at the watermark.

    Rows are emitted once, when the watermark (latest event time minus
    ``delay``) passes the end of their hour; messages arriving after that are
    dropped, which is what keeps the state bounded.

    A reading dated more than ``ahead`` after its broker time has a wrong clock.
    It would move the watermark past everything that follows, so it goes to the
    table ``<table>_ahead`` instead.
    """
    decoded = topics.read_stream(spark, topic).select(
        F.col("timestamp").alias("broker_time"), *decoded_columns(F.col("value"))
    )
    decoded = decoded.withColumn("event_time", parse_event_time(F.col("timestamp")))
    early = F.col("event_time") > F.col("broker_time") + F.expr(f"INTERVAL {ahead}")
    append_stream(
        decoded.where(early), f"{table}_ahead", storage, database, "Readings dated well after they arrived"
    )
    placed = (
        decoded.where(F.col("event_time").isNotNull() & ~F.coalesce(early, F.lit(False)))
        .withWatermark("event_time", delay)
        .join(temperature_sensors(sensors).select("sensor_id", "location"), "sensor_id")
    )
    result = placed.groupBy("location", F.window("event_time", "1 hour").alias("w")).agg(
        F.max("value").alias("max_temperature")
    ).select("location", F.col("w.start").alias("window_start"), "max_temperature")
    return append_stream(result, table, storage, database, "Closed hourly maxima per location")


def _latest_rows(df: DataFrame) -> DataFrame:
    best = df.groupBy("sensor_id").agg(
        F.max(F.struct("event_time", "reading_id", "value", "unit")).alias("best")
    )
    fields = ("event_time", "reading_id", "value", "unit")
    return best.select("sensor_id", *[F.col(f"best.{c}").alias(c) for c in fields])


def latest_reading_upsert(
    spark: SparkSession, topic: topics.Topic, database: str, checkpoint: str, table: str = "latest_readings"
) -> DataFrame:
    """Merge every micro-batch into a table of each sensor's latest reading.

    A batch row replaces the stored row of its sensor only when it wins the
    ordering (event time, then reading id, value and unit), so a late, older
    reading never overwrites a newer one, and replaying a batch changes nothing.
    """
    target = qualified(database, table)
    decoded = decoded_stream(spark, topic).withColumn("event_time", parse_event_time(F.col("timestamp")))
    rows = decoded.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time", "reading_id", "value", "unit"
    )

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        incoming = _latest_rows(batch)
        if table_exists(spark, target):
            incoming = _latest_rows(current_table(spark, target).unionByName(incoming))
        return incoming

    return _replace_each_batch(
        rows, table, database, checkpoint, "Latest reading per sensor", output_mode="append", transform=merge
    )


def late_arrivals(
    spark: SparkSession,
    topic: topics.Topic,
    database: str,
    storage: str,
    lag_seconds: int = 3600,
    table: str = "late_messages",
) -> DataFrame:
    """Append messages whose broker time is more than ``lag`` after their measurement time."""
    # The payload carries the measurement time; the message timestamp is the broker time.
    rows = topics.read_stream(spark, topic).select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        parse_event_time(decode_payload(F.col("value"))["timestamp"]).alias("event_time"),
    )
    lateness = F.unix_micros("broker_time") - F.unix_micros("event_time")
    late = rows.where(F.col("event_time").isNotNull() & (lateness > F.lit(lag_seconds * 1_000_000))).select(
        "partition",
        "offset",
        "event_time",
        "broker_time",
        F.floor(lateness / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )
    return append_stream(late, table, storage, database, "Messages that reached the broker late")


def message_counts_by_sensor(
    spark: SparkSession, topic: topics.Topic, database: str, checkpoint: str, table: str = "message_counts"
) -> DataFrame:
    """Running count of messages per decoded sensor id (null included), stored after each batch."""
    counts = decoded_stream(spark, topic).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("message_count"))
    return _replace_each_batch(counts, table, database, checkpoint, "Messages per sensor id")


def threshold_alerts(
    spark: SparkSession,
    topic: topics.Topic,
    sensors: DataFrame,
    database: str,
    storage: str,
    threshold: float = 8.0,
    table: str = "temperature_alerts",
) -> DataFrame:
    """Append one alert per (reading, temperature sensor row) with a value above ``threshold``."""
    decoded = decoded_stream(spark, topic)
    hot = decoded.where(F.col("value") > F.lit(threshold)).where(~F.isnan("value"))
    alerts = hot.join(temperature_sensors(sensors).select("sensor_id", "location"), "sensor_id").select(
        "reading_id", "sensor_id", "location", "timestamp", "value"
    )
    return append_stream(alerts, table, storage, database, "Temperature readings above the alert threshold")


def to_dated_folder(spark: SparkSession, topic: topics.Topic, folder: str, checkpoint: str) -> DataFrame:
    """Land every decoded reading in a Parquet folder partitioned by UTC measurement day."""
    decoded = decoded_stream(spark, topic)
    dated = decoded.withColumn("day", utc_day(parse_event_time(F.col("timestamp"))))
    query = (
        dated.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return spark.read.parquet(folder)


def consumer_progress(
    spark: SparkSession, topic: topics.Topic, database: str, checkpoint: str, table: str = "consumer_progress"
) -> DataFrame:
    """Per topic partition: first and last absorbed offsets and the number of messages absorbed."""
    messages = topics.read_stream(spark, topic)
    progress = messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("message_count"),
    )
    return _replace_each_batch(progress, table, database, checkpoint, "Absorbed offsets per topic partition")


def ingest_with_quarantine(
    spark: SparkSession,
    topic: topics.Topic,
    database: str,
    checkpoint: str,
    readings_table: str = "fact_readings",
    quarantine_table: str = "payload_quarantine",
) -> DataFrame:
    """Route good payloads to the readings table and unreadable ones to a quarantine table.

    Both outputs come from one query and one checkpoint. Each micro-batch
    overwrites its own ``batch`` partition in both tables, so a batch replayed
    after a failure replaces what it wrote before instead of adding to it.
    """
    readings_target = qualified(database, readings_table)
    quarantine_target = qualified(database, quarantine_table)
    messages = topics.read_stream(spark, topic).select(
        "partition", "offset", "value", payload_problem(F.col("value")).alias("reason")
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # One micro-batch feeds two writes; keep it for the second instead of re-reading it.
        batch = batch.persist()
        try:
            good = batch.where(F.col("reason").isNull()).select(*decoded_columns(F.col("value")))
            bad = batch.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
            for df, target in ((good, readings_target), (bad, quarantine_target)):
                if not table_exists(session, target):
                    empty = session.createDataFrame([], df.schema).withColumn("batch", F.lit(0).cast("long"))
                    empty.write.format("parquet").partitionBy("batch").saveAsTable(target)
                view = f"batch_rows_{uuid.uuid4().hex[:8]}"
                df.createOrReplaceTempView(view)
                try:
                    session.sql(
                        f"INSERT OVERWRITE TABLE {target} PARTITION (batch = {batch_id}) SELECT * FROM {view}"
                    )
                finally:
                    session.catalog.dropTempView(view)
        finally:
            batch.unpersist()

    query = (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(route)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    if not table_exists(spark, readings_target):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in (
            ("reading_id", "string"), ("sensor_id", "string"), ("timestamp", "string"),
            ("value", "double"), ("unit", "string"))))
    return spark.table(readings_target).select(*READING_COLUMNS)
