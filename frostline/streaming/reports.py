"""Stored reports that follow the readings topic, late messages included.

Both jobs keep what they need of earlier messages by time, so a run touches only
the days or hours that its new messages fall into:

* the daily temperature report keeps the readings of each day and works out
  anew the days that got some;
* excursion alerts keep each sensor's temperatures by the hour, as state of the
  query, and give on only where temperature was above the threshold.

A micro-batch that is repeated after a failure stores the same rows in the same
place again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from frostline.functions.timeparse import MICROS_PER_HOUR, MICROS_PER_MINUTE, parse_event_time, utc_day
from frostline.operators.flagship import temperature_sensors
from frostline.plans.tables import current_table, materialize, qualified, run_to_completion, set_comment, table_exists
from frostline.schema import READING_COLUMNS
from frostline.sources import topic as topics
from frostline.streaming.jobs import decoded_stream

#: Activation energy over the gas constant in kelvin, and 0 °C in kelvin, as cold-chain audits take them.
ACTIVATION_KELVIN = 10_000.0
ZERO_CELSIUS = 273.15
#: Temperatures that a working probe can report.
PLAUSIBLE = (-50.0, 50.0)


def _create_partitioned(spark: SparkSession, name: str, schema: str, by: str, comment: str) -> None:
    if not table_exists(spark, name):
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY ({by})")
        set_comment(spark, name, comment)


def _overwrite(rows: DataFrame, name: str, partition: str, only_touched: bool = False) -> None:
    """Replace the partitions that ``partition`` names; with ``only_touched``, those that get rows."""
    spark, view, mode = rows.sparkSession, f"rows_{uuid.uuid4().hex}", "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    rows.createOrReplaceTempView(view)
    spark.conf.set(mode, "dynamic" if only_touched else "static")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition}) SELECT * FROM {view}")
    finally:
        spark.conf.set(mode, before)
        spark.catalog.dropTempView(view)


def daily_temperatures(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count, extremes and mean kinetic temperature per location and day of distinct readings with a ``day``.

    Readings shrink to one row per sensor and day before they meet the registry,
    whose repeated rows count as in the other temperature reports.
    """
    kelvin = F.col("value") + ZERO_CELSIUS
    per_sensor = (
        readings.where(F.col("value").between(*PLAUSIBLE))
        .groupBy("sensor_id", "day")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum(F.exp(-ACTIVATION_KELVIN / kelvin)).alias("weight"),
        )
    )
    placed = per_sensor.join(temperature_sensors(sensors).select("sensor_id", "location"), "sensor_id")
    mean = F.sum("weight") / F.sum("n")
    return placed.groupBy("location", "day").agg(
        F.sum("n").alias("reading_count"),
        F.min("low").alias("min_temperature"),
        F.max("high").alias("max_temperature"),
        (ACTIVATION_KELVIN / -F.log(mean) - ZERO_CELSIUS).alias("mean_kinetic_temperature"),
    )


def nightly_temperature_report(
    spark: SparkSession,
    topic: topics.Topic,
    sensors: DataFrame,
    database: str,
    checkpoint: str,
    table: str = "nightly_temperature_report",
) -> DataFrame:
    """Absorb unread messages and bring the stored report up to date for the days they were measured on.

    Equal readings count once, also when they come in different runs. Days
    without new readings stay as stored, and so does everything when there are
    no new messages.
    """
    report, kept = qualified(database, table), qualified(database, f"{table}_readings")
    values = "reading_count bigint, min_temperature double, max_temperature double, mean_kinetic_temperature double"
    _create_partitioned(spark, report, f"location string, {values}, day date", "day", "Daily temperatures per location")
    fields = "reading_id string, sensor_id string, timestamp string, value double, unit string"
    _create_partitioned(
        spark, kept, f"{fields}, batch bigint, day date", "batch, day", "Readings behind the daily temperature report"
    )
    rows = decoded_stream(spark, topic).withColumn("day", utc_day(parse_event_time(F.col("timestamp"))))
    rows = rows.where(F.col("day").isNotNull() & F.col("sensor_id").isNotNull())

    def absorb(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        _overwrite(batch.select(*READING_COLUMNS, "day").distinct(), kept, f"batch = {number}, day")
        stored = current_table(session, kept)
        touched = [r.day for r in stored.where(F.col("batch") == number).select("day").distinct().collect()]
        if touched:
            readings = stored.where(F.col("day").isin(touched)).select(*READING_COLUMNS, "day").distinct()
            days = daily_temperatures(readings, sensors)
            columns = [c for c in session.table(report).columns if c != "day"]
            _overwrite(days.select(*columns, "day"), report, "day", only_touched=True)

    run_to_completion(
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(absorb)
        .trigger(availableNow=True)
        .start()
    )
    return current_table(spark, report).select(
        "location", "day", *(c.split()[0] for c in values.split(", "))
    )


PARTS_SCHEMA = (
    "sensor_id string, bucket long, first_micros long, last_micros long, "
    "begins array<long>, ends array<long>, peaks array<double>"
)


def warm_parts(times: np.ndarray, values: np.ndarray, threshold: float, longest_break: int, least: int) -> np.ndarray:
    """Runs above the threshold as columns (begin, end, peak); inner runs no longer than ``least`` are left out."""
    above = values > threshold
    follows = np.zeros(len(times), bool)
    follows[1:] = above[1:] & above[:-1] & (np.diff(times) <= longest_break)
    begins = np.flatnonzero(above & ~follows)
    if not len(begins):
        return np.zeros((3, 0))
    ends = np.flatnonzero(above & ~np.append(follows[1:], False))
    peaks = np.array([values[a : b + 1].max() for a, b in zip(begins, ends)])
    open_ended = (begins == 0) | (ends == len(times) - 1)
    kept = open_ended | (times[ends] - times[begins] > least)
    return np.array([times[begins], times[ends], peaks], dtype=object)[:, kept]


def joined_excursions(parts: DataFrame, longest_break: int, least: int) -> DataFrame:
    """Alerts from the newest parts of every sensor and hour.

    A run goes on in the sensor's next hour with readings if it holds the last
    reading of one and the first of the other. An hour has only a few parts, so
    a window over one sensor stays small.
    """
    state = F.struct("first_micros", "last_micros", "begins", "ends", "peaks")
    newest = parts.groupBy("sensor_id", "bucket").agg(F.max_by(state, "batch").alias("p"))
    each = F.explode_outer(F.arrays_zip("p.begins", "p.ends", "p.peaks")).alias("run")
    bounds = ["sensor_id", "bucket", "first_micros", "last_micros"]
    runs = newest.select("sensor_id", "bucket", "p.first_micros", "p.last_micros", each).select(
        *bounds, F.col("run.begins").alias("begin"), F.col("run.ends").alias("end"), F.col("run.peaks").alias("peak")
    )
    in_order = Window.partitionBy("sensor_id").orderBy("bucket", "begin")
    open_end = F.lag(F.when(F.col("end") == F.col("last_micros"), F.col("end"))).over(in_order)
    goes_on = (F.col("begin") == F.col("first_micros")) & (F.col("begin") - open_end <= longest_break)
    marked = runs.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    numbered = marked.withColumn("run", F.sum("new").over(in_order)).where(F.col("begin").isNotNull())
    whole = numbered.groupBy("sensor_id", "run").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.max("peak").alias("peak_value")
    )
    return whole.where(F.col("end") - F.col("begin") > least).select(
        "sensor_id",
        F.timestamp_micros("begin").alias("start_time"),
        F.timestamp_micros("end").alias("end_time"),
        "peak_value",
    )


def excursion_alerts(
    spark: SparkSession,
    topic: topics.Topic,
    sensors: DataFrame,
    database: str,
    checkpoint: str,
    threshold: float = 8.0,
    minutes: int = 15,
    gap_minutes: int = 20,
    table: str = "excursion_alerts",
) -> DataFrame:
    """Keep a table of the times a sensor's temperature stayed above ``threshold`` for more than ``minutes``.

    Readings more than ``gap_minutes`` apart belong to different excursions, and
    of several at one instant the largest counts. A late message may lengthen,
    join, split or withdraw alerts.

    State is kept per sensor and hour, so one that sends a third of all messages
    is spread over its hours. The number of state partitions is fixed by
    ``spark.sql.shuffle.partitions`` on the first run.
    """
    longest_break, least = gap_minutes * MICROS_PER_MINUTE, minutes * MICROS_PER_MINUTE
    parts_table = qualified(database, f"{table}_parts")
    _create_partitioned(spark, parts_table, f"{PARTS_SCHEMA}, batch bigint", "batch", "Excursions per sensor and hour")
    micros = F.unix_micros(parse_event_time(F.col("timestamp")))
    ids = temperature_sensors(sensors).select("sensor_id").distinct()
    rows = (
        decoded_stream(spark, topic)
        .select("sensor_id", micros.alias("micros"), "value")
        .where(F.col("micros").isNotNull() & (F.abs("value") < float("inf")))
        .join(ids, "sensor_id")
        .withColumn("bucket", F.floor(F.col("micros") / MICROS_PER_HOUR))
    )

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, values = (np.frombuffer(x, t) for x, t in zip(state.get if state.exists else (b"", b""), ("i8", "f8")))
        for batch in batches:
            times = np.concatenate([times, batch["micros"].to_numpy("i8")])
            values = np.concatenate([values, batch["value"].to_numpy("f8")])
            order = np.lexsort((values, times))
            last = order[np.append(np.diff(times[order]) > 0, True)]  # the largest value of each instant
            times, values = times[last], values[last]
        state.update((times.tobytes(), values.tobytes()))
        begins, ends, peaks = (list(x) for x in warm_parts(times, values, threshold, longest_break, least))
        yield pd.DataFrame(
            {
                "sensor_id": [key[0]],
                "bucket": [key[1]],
                "first_micros": [times[0]],
                "last_micros": [times[-1]],
                "begins": [begins],
                "ends": [ends],
                "peaks": [peaks],
            }
        )

    parts = rows.groupBy("sensor_id", "bucket").applyInPandasWithState(
        follow, PARTS_SCHEMA, "times binary, temperatures binary", "update", GroupStateTimeout.NoTimeout
    )

    def store(batch: DataFrame, number: int) -> None:
        _overwrite(batch, parts_table, f"batch = {number}")
        alerts = joined_excursions(current_table(batch.sparkSession, parts_table), longest_break, least)
        materialize(alerts, table, database, "Times a sensor stayed too warm")

    run_to_completion(
        parts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    if not table_exists(spark, qualified(database, table)):
        materialize(joined_excursions(spark.table(parts_table), longest_break, least), table, database)
    return current_table(spark, qualified(database, table))
