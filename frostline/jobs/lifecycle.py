"""Jobs for the stored-table lifecycle: the batch and streaming warehouse jobs and inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.jobs.workspace import new_workspace
from frostline.operators.flagship import temperature_readings
from frostline.plans import audit, warehouse
from frostline.plans.tables import materialize
from frostline.schema import COMMENT_DIM_SENSORS, DIM_SENSORS
from frostline.sources import tables
from frostline.sources import topic as topics


def reading_topic(data_dir: str) -> topics.FolderTopic:
    """The exported ``reading_messages`` table of a data folder, read as a topic."""
    return topics.FolderTopic(path=tables.table_path(data_dir, tables.READING_MESSAGES) + "*")


def batch_python_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job into a new database; returns ``fact_warehouse_temperature``."""
    ws = new_workspace(spark, "batch")
    return warehouse.run_batch(
        spark,
        tables.table_path(data_dir, tables.SENSORS),
        tables.table_path(data_dir, tables.READINGS),
        ws.database,
    )


def batch_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job in its SQL form into a new database; returns the aggregate."""
    ws = new_workspace(spark, "batch-sql")
    return warehouse.run_batch_sql(
        spark,
        tables.table_path(data_dir, tables.SENSORS),
        tables.table_path(data_dir, tables.READINGS),
        ws.database,
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job into a new database, print its tables with previews, return the counts."""
    ws = new_workspace(spark, "audit")
    warehouse.run_batch(
        spark,
        tables.table_path(data_dir, tables.SENSORS),
        tables.table_path(data_dir, tables.READINGS),
        ws.database,
    )
    return audit.print_report(spark, ws.database, n=2)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sensors as ``dim_sensors`` and show two of its rows at full length."""
    ws = new_workspace(spark, "preview")
    stored = materialize(tables.sensors(spark, data_dir), DIM_SENSORS, ws.database, COMMENT_DIM_SENSORS)
    rows = audit.preview(stored, 2)
    rows.show(truncate=False)
    return rows


def temporary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the joined temperature readings as a session view and read it back by name."""
    view = "temperature_readings"
    temperature_readings(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    ).createOrReplaceTempView(view)
    return spark.table(view)


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading as a keyless JSON message to a new topic folder; read it back."""
    ws = new_workspace(spark, "publish")
    topic = topics.FolderTopic(path=ws.path("topic"), name="readings")
    topics.publish(tables.readings(spark, data_dir), topic)
    return topics.read_batch(spark, topic).select("key", "value", "topic")


def stream_python_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming job: ingest the topic, reload sensors, recompute the aggregate."""
    ws = new_workspace(spark, "stream")
    return warehouse.run_stream(
        spark, tables.table_path(data_dir, tables.SENSORS), reading_topic(data_dir), ws.database, ws.root
    )


def stream_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming job whose aggregate is maintained incrementally by a SQL query."""
    ws = new_workspace(spark, "stream-sql")
    return warehouse.run_stream_sql(
        spark, tables.table_path(data_dir, tables.SENSORS), reading_topic(data_dir), ws.database, ws.root
    )


def rerun_without_new_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job twice on unchanged input; return the stored tables' row counts."""
    ws = new_workspace(spark, "rerun")
    for _ in range(2):
        warehouse.run_stream(
            spark, tables.table_path(data_dir, tables.SENSORS), reading_topic(data_dir), ws.database, ws.root
        )
    return audit.audit_tables(spark, ws.database)
