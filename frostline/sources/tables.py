"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENSORS = "sensors"
READINGS = "readings"
READING_MESSAGES = "reading_messages"
REGISTRY_BATCHES = "registry_batches"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder, taking the schema from the Parquet footers."""
    return spark.read.parquet(table_path(data_dir, name))


def sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SENSORS)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, READINGS)


def reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, READING_MESSAGES)
