"""Jobs for the streaming queries over the readings topic of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.jobs.lifecycle import reading_topic
from frostline.jobs.workspace import new_workspace
from frostline.sources import tables
from frostline.streaming import jobs as streaming
from frostline.streaming import reports


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic storing each reading id once."""
    ws = new_workspace(spark, "stream-dedup")
    return streaming.dedup_ingest(spark, reading_topic(data_dir), ws.database, ws.root)


def stream_hourly_max_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly maxima per location from the topic, late messages included."""
    ws = new_workspace(spark, "stream-hourly")
    return streaming.hourly_max_by_location(
        spark, reading_topic(data_dir), tables.sensors(spark, data_dir), ws.database, ws.path("checkpoint")
    )


def stream_windowed_max_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly maxima per location with a two-hour watermark."""
    ws = new_workspace(spark, "stream-watermark")
    return streaming.windowed_max_with_watermark(
        spark, reading_topic(data_dir), tables.sensors(spark, data_dir), ws.database, ws.root
    )


def stream_latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a latest-reading-per-sensor table."""
    ws = new_workspace(spark, "stream-latest")
    return streaming.latest_reading_upsert(spark, reading_topic(data_dir), ws.database, ws.path("checkpoint"))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that reached the broker more than an hour after their measurement."""
    ws = new_workspace(spark, "stream-late")
    return streaming.late_arrivals(spark, reading_topic(data_dir), ws.database, ws.root)


def stream_message_counts_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message counts per sensor id."""
    ws = new_workspace(spark, "stream-counts")
    return streaming.message_counts_by_sensor(spark, reading_topic(data_dir), ws.database, ws.path("checkpoint"))


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for temperature readings above 8 °C, with the sensor's location."""
    ws = new_workspace(spark, "stream-alerts")
    return streaming.threshold_alerts(
        spark, reading_topic(data_dir), tables.sensors(spark, data_dir), ws.database, ws.root
    )


def stream_to_dated_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings landed in a folder partitioned by measurement day."""
    ws = new_workspace(spark, "stream-dated")
    return streaming.to_dated_folder(
        spark, reading_topic(data_dir), ws.path("readings_by_day"), ws.path("checkpoint")
    )


def stream_consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absorbed offsets per topic partition after ingestion."""
    ws = new_workspace(spark, "stream-progress")
    return streaming.consumer_progress(spark, reading_topic(data_dir), ws.database, ws.path("checkpoint"))


def stream_ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest good payloads into fact_readings and quarantine the unreadable ones."""
    ws = new_workspace(spark, "stream-quarantine")
    return streaming.ingest_with_quarantine(spark, reading_topic(data_dir), ws.database, ws.path("checkpoint"))


def nightly_temperature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperatures per location, with the mean kinetic temperature, kept current from the topic."""
    ws = new_workspace(spark, "nightly")
    return reports.nightly_temperature_report(
        spark, reading_topic(data_dir), tables.sensors(spark, data_dir), ws.database, ws.path("checkpoint")
    )


def stream_excursion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for sensors that stayed above 8 °C for more than fifteen minutes."""
    ws = new_workspace(spark, "excursions")
    return reports.excursion_alerts(
        spark, reading_topic(data_dir), tables.sensors(spark, data_dir), ws.database, ws.path("checkpoint")
    )
