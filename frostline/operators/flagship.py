"""The warehouse-temperature question: maximum temperature per location.

Readings join the sensor registry on ``sensor_id`` (inner, exact, no
deduplication: a sensor registered in two locations counts in both), only
sensors whose ``sensor_type`` is exactly ``temperature`` are kept, and the
maximum value is taken per location. ``max`` skips nulls and ranks NaN above
every number; a null location is a group of its own.

Plan shape. The readings side is reduced to one partial maximum per
``sensor_id`` before it meets the registry. Because ``max`` is idempotent,
taking it per sensor first and then per location gives the same answer as
taking it over the fanned-out join, and the partial aggregate is combined
map-side, so a sensor that sends a third of all readings never concentrates in
one task. The join then sees one row per sensor id, and Spark is free to
broadcast the registry only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.schema import TEMPERATURE

# The same rule in SQL over views named readings and sensors (runs on Spark SQL and DuckDB).
MAX_TEMPERATURE_BY_LOCATION_SQL = """
SELECT s.location, MAX(r.value) AS max_temperature
FROM readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE s.sensor_type = 'temperature'
GROUP BY s.location
"""

# The joined temperature readings before grouping, as the session view holds them.
TEMPERATURE_READINGS_SQL = """
SELECT r.sensor_id, r.reading_id, r.timestamp, r.value, r.unit, s.location, s.sensor_type
FROM readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE s.sensor_type = 'temperature'
"""


def temperature_sensors(sensors: DataFrame) -> DataFrame:
    """Registry rows of temperature sensors (exact match on the type text)."""
    return sensors.where(F.col("sensor_type") == F.lit(TEMPERATURE))


def temperature_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Joined readings of temperature sensors, one row per (reading, sensor row) pair.

    Columns: ``sensor_id``, then the reading's other columns, then the sensor's.
    """
    return readings.join(temperature_sensors(sensors), "sensor_id", "inner")


def max_temperature_by_location(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """``location, max_temperature``: the largest temperature reading per location."""
    per_sensor = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.max("value").alias("sensor_max"))
    )
    placed = per_sensor.join(
        temperature_sensors(sensors).select("sensor_id", "location"), "sensor_id", "inner"
    )
    return placed.groupBy("location").agg(F.max("sensor_max").alias("max_temperature"))


def max_temperature_by_location_sql(spark, readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """The same result through Spark SQL, with the two inputs passed as DataFrames."""
    query = MAX_TEMPERATURE_BY_LOCATION_SQL.replace("FROM readings r", "FROM {readings} r")
    query = query.replace("JOIN sensors s", "JOIN {sensors} s")
    return spark.sql(query, readings=readings, sensors=sensors)
