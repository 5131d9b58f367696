"""Schemas, table names and table comments shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of a reading, as stored in Parquet and as carried by a topic payload.
READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
    ]
)
SENSOR_COLUMNS = [f.name for f in SENSOR_SCHEMA.fields]

# What a message-stream source returns for one topic (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Stored table names of the warehouse-temperature jobs.
DIM_SENSORS = "dim_sensors"
FACT_READINGS = "fact_readings"
FACT_WAREHOUSE_TEMPERATURE = "fact_warehouse_temperature"
ALL_TABLE_NAMES = (DIM_SENSORS, FACT_READINGS, FACT_WAREHOUSE_TEMPERATURE)

# Table comments, as the jobs attach them. The batch readings comment ends in a space.
COMMENT_DIM_SENSORS = "Sensors dimensional table"
COMMENT_FACT_READINGS_BATCH = "Fact table with sensors readings "
COMMENT_FACT_READINGS_STREAM = "Fact table with sensors readings"
COMMENT_FACT_WAREHOUSE_TEMPERATURE = "Fact table of temperature statistics per location"

TEMPERATURE = "temperature"
HUMIDITY = "humidity"
CELSIUS = "°C"
RELATIVE_HUMIDITY = "%RH"
