"""Raw readings for recent days only, and hourly summaries per sensor for older ones.

A roll-up moves rows from the readings table into the summaries. Both new
versions are written first. Then the summaries are pointed at theirs, whose
folder name says which version of the readings it was made from and which one
is to replace that. This is the step that counts: a roll-up that breaks off
before it has changed nothing, and one that breaks off after it is completed by
the next call, before anything else happens to either table.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.timeparse import utc_hour
from frostline.operators.flagship import max_temperature_by_location
from frostline.operators.series import with_event_time
from frostline.plans.batch_tables import next_folder, point_at, table_folder
from frostline.plans.tables import current_table, new_version, qualified, retire_versions, sql_string, table_exists
from frostline.schema import FACT_READINGS

SUMMARIES = "fact_readings_hourly"
COMMENT_SUMMARIES = "Hourly summaries of readings that are no longer kept"
SUMMARY_SCHEMA = (
    "sensor_id string, hour_start timestamp, reading_count bigint, value_count bigint,"
    " min_value double, max_value double, mean_value double"
)


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """One row per sensor and UTC hour of readings with an ``event_time``; a null sensor is one of its own.

    Nulls count as readings only, NaN is above every number, and repeats count each time.
    """
    return readings.groupBy("sensor_id", utc_hour(F.col("event_time")).alias("hour_start")).agg(
        F.count("*").alias("reading_count"),
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries with one row for each sensor and hour, from any number of them."""
    values = F.when(F.col("value_count") > 0, F.col("value_count"))
    return summaries.groupBy("sensor_id", "hour_start").agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum(F.col("mean_value") * values) / F.sum(values)).alias("mean_value"),
    )


def _name(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]


def complete_roll_up(spark: SparkSession, database: str) -> None:
    """If the last roll-up broke off between its two tables, take its rows out of the readings too."""
    summaries, readings = qualified(database, SUMMARIES), qualified(database, FACT_READINGS)
    if not table_exists(spark, summaries):
        return
    made = re.search(r"-from-(.+)-to-([0-9a-f]{32}.*)$", _name(table_folder(spark, summaries)))
    if made and _name(table_folder(spark, readings)) == made[1]:
        versions = new_version(spark, FACT_READINGS, database).rsplit("/", 1)[0]
        spark.sql(f"ALTER TABLE {readings} SET LOCATION {sql_string(f'{versions}/{made[2]}')}")


def append_readings(rows: DataFrame, database: str) -> DataFrame:
    """Add rows to the stored readings, late ones included; return the table."""
    spark, target = rows.sparkSession, qualified(database, FACT_READINGS)
    complete_roll_up(spark, database)
    rows.select(*spark.table(target).columns).write.insertInto(target)
    return current_table(spark, target)


def roll_up(spark: SparkSession, database: str, cutoff: dt.datetime) -> DataFrame:
    """Move readings measured before ``cutoff`` into the hourly summaries; return these.

    Readings without a measurement time stay. Late ones join the summary of their
    hour. Run it while nothing is being appended.

    Raw readings are scanned twice, and reach a shuffle only as one row per task,
    sensor and hour. All summaries are written anew, one row per sensor and hour.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    complete_roll_up(spark, database)
    target = qualified(database, FACT_READINGS)
    readings = current_table(spark, target)
    old = F.coalesce(F.col("event_time") < F.lit(cutoff), F.lit(False))
    timed = with_event_time(readings)
    rest = next_folder(spark, FACT_READINGS, database)
    timed.where(~old).select(*readings.columns).write.mode("errorifexists").parquet(rest)

    summaries = qualified(database, SUMMARIES)
    parts = hourly_summaries(timed.where(old))
    if table_exists(spark, summaries):
        parts = merged_summaries(current_table(spark, summaries).unionByName(parts))
    folder = f"{new_version(spark, SUMMARIES, database)}-from-{_name(table_folder(spark, target))}-to-{_name(rest)}"
    parts.write.mode("errorifexists").parquet(folder)
    if table_exists(spark, summaries):
        point_at(spark, summaries, folder)
    else:
        schema = spark.createDataFrame([], SUMMARY_SCHEMA).schema
        spark.catalog.createTable(
            summaries, path=folder, source="parquet", schema=schema, description=COMMENT_SUMMARIES
        )
    complete_roll_up(spark, database)
    retire_versions(spark, rest)
    return current_table(spark, summaries)


def max_temperature_of_all(spark: SparkSession, database: str, sensors: DataFrame) -> DataFrame:
    """Maximum temperature per location over the readings still kept and those rolled up."""
    kept = current_table(spark, qualified(database, FACT_READINGS)).select("sensor_id", "value")
    rolled = current_table(spark, qualified(database, SUMMARIES)).select("sensor_id", F.col("max_value").alias("value"))
    return max_temperature_by_location(kept.unionByName(rolled), sensors)
