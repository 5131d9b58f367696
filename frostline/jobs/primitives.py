"""Jobs for the building blocks: scans, projections, filters, joins, table kinds and generation.

Each of these is one Spark call or a short chain; they exist as named
queries so that every step of the warehouse jobs can be run and checked on
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.payload import decode_payload, payload_text
from frostline.jobs.lifecycle import reading_topic
from frostline.jobs.workspace import new_workspace
from frostline.operators.flagship import temperature_sensors
from frostline.plans import warehouse
from frostline.plans.tables import append_stream, create_table_as, materialize
from frostline.schema import (
    ALL_TABLE_NAMES,
    COMMENT_DIM_SENSORS,
    COMMENT_FACT_READINGS_BATCH,
    DIM_SENSORS,
    FACT_READINGS,
)
from frostline.sources import parquet, tables
from frostline.sources import topic as topics

PARQUET_SCAN_SQL = "SELECT * FROM readings"
FILTER_EQUALS_SQL = "SELECT * FROM sensors WHERE sensor_type = 'temperature'"
PROJECT_ALIAS_SQL = "SELECT sensor_id, location AS warehouse, sensor_type AS kind FROM sensors"
JOIN_ON_SQL = """
SELECT r.reading_id, r.sensor_id, r.timestamp, r.value, r.unit, s.location, s.sensor_type
FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
"""
JOIN_USING_SQL = """
SELECT sensor_id, r.reading_id, r.timestamp, r.value, r.unit, s.location, s.sensor_type
FROM readings r JOIN sensors s USING (sensor_id)
"""
GROUPED_MAX_SQL = "SELECT sensor_id, MAX(value) AS max_value FROM readings GROUP BY sensor_id"
ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM readings"
SQL_MATERIALIZED_VIEW_SQL = "SELECT * FROM sensors"
MESSAGE_STREAM_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType
FROM reading_messages
"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings file read with the schema from its footers."""
    return parquet.read_parquet(spark, tables.table_path(data_dir, tables.READINGS))


def sql_path_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings file queried from SQL by path, without registering a table."""
    return parquet.sql_path_scan(spark, tables.table_path(data_dir, tables.READINGS))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored as ``fact_readings`` and read back by name from SQL."""
    ws = new_workspace(spark, "table-scan")
    materialize(tables.readings(spark, data_dir), FACT_READINGS, ws.database, COMMENT_FACT_READINGS_BATCH)
    return spark.sql(f"SELECT * FROM {ws.table(FACT_READINGS)}")


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as a message stream returns it, absorbed into a table from the earliest offset."""
    ws = new_workspace(spark, "source")
    stream = topics.read_stream(spark, reading_topic(data_dir))
    return append_stream(stream, "reading_messages", ws.root, ws.database, "Raw topic messages")


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with its columns picked and renamed for display."""
    sensors = tables.sensors(spark, data_dir)
    return sensors.select("sensor_id", F.col("location").alias("warehouse"), F.col("sensor_type").alias("kind"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose type is exactly ``temperature``."""
    return temperature_sensors(tables.sensors(spark, data_dir))


def payload_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message payload as text (invalid UTF-8 is flagged by the quarantine, not here)."""
    messages = tables.reading_messages(spark, data_dir)
    return messages.select("partition", "offset", payload_text(F.col("value")).alias("text"))


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads parsed into one struct column, then lifted to top-level columns."""
    messages = tables.reading_messages(spark, data_dir)
    return messages.select(decode_payload(F.col("value")).alias("data")).select("data.*")


def join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined to every registry row on the shared ``sensor_id`` name."""
    return tables.readings(spark, data_dir).join(tables.sensors(spark, data_dir), "sensor_id", "inner")


def join_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join written in SQL with aliases and an explicit condition."""
    query = JOIN_ON_SQL.replace("FROM readings r", "FROM {readings} r")
    query = query.replace("JOIN sensors s", "JOIN {sensors} s")
    return spark.sql(query, readings=tables.readings(spark, data_dir), sensors=tables.sensors(spark, data_dir))


def grouped_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum reading value per sensor id (null ids form a group)."""
    return tables.readings(spark, data_dir).groupBy("sensor_id").agg(F.max("value").alias("max_value"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of readings rows, repeats included."""
    return tables.readings(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


def materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry stored as a materialized view (replaced on every run)."""
    ws = new_workspace(spark, "mv")
    return materialize(tables.sensors(spark, data_dir), DIM_SENSORS, ws.database, COMMENT_DIM_SENSORS)


def sql_materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry stored from a SQL query over its Parquet path."""
    ws = new_workspace(spark, "sql-mv")
    path = tables.table_path(data_dir, tables.SENSORS)
    return create_table_as(spark, DIM_SENSORS, f"SELECT * FROM parquet.`{path}`", ws.database, COMMENT_DIM_SENSORS)


def sql_create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-location aggregate stored by a CREATE-TABLE-AS query over stored tables."""
    ws = new_workspace(spark, "ctas")
    for table, name, comment in (
        (DIM_SENSORS, tables.SENSORS, COMMENT_DIM_SENSORS),
        (FACT_READINGS, tables.READINGS, COMMENT_FACT_READINGS_BATCH),
    ):
        query = f"SELECT * FROM parquet.`{tables.table_path(data_dir, name)}`"
        create_table_as(spark, table, query, ws.database, comment)
    return warehouse.store_aggregate_sql(spark, ws.database)


def table_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment attached to each table the batch job stores."""
    ws = new_workspace(spark, "comments")
    warehouse.run_batch(
        spark,
        tables.table_path(data_dir, tables.SENSORS),
        tables.table_path(data_dir, tables.READINGS),
        ws.database,
    )
    rows = [(name, spark.catalog.getTable(ws.table(name)).description) for name in ALL_TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, comment string")


def streaming_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic messages appended to a streaming table until none are left."""
    ws = new_workspace(spark, "streaming-table")
    return warehouse.ingest_readings(spark, reading_topic(data_dir), ws.database, ws.root)
