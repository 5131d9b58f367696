"""Jobs for the warehouse-temperature question and the reading statistics around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import flagship, humidity, profiles, series
from frostline.sources import tables


def max_temperature_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum temperature per warehouse location (the flagship question)."""
    return flagship.max_temperature_by_location(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    )


def reading_stats_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, minimum, maximum and mean of readings per location and sensor type."""
    return profiles.reading_stats_by_location_type(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    )


def location_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sensors of each type sit in each location."""
    return profiles.location_sensor_counts(tables.sensors(spark, data_dir))


def max_temperature_with_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum temperature per location, with the reading, sensor and time that reached it."""
    return profiles.max_temperature_with_sensor(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    )


def range_violations_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside their type's expected range, per location and type."""
    return profiles.range_violations_by_location(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    )


def hourly_max_temperature_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum temperature per location and UTC clock hour."""
    return series.hourly_max_temperature_by_location(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    )


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's most recent reading by measurement time."""
    return series.latest_reading_per_sensor(tables.readings(spark, data_dir))


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement-time text of every reading parsed to a UTC timestamp."""
    return series.timestamp_normalize(tables.readings(spark, data_dir))


def top_sensors_by_reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensor ids sending the most readings."""
    return profiles.top_sensors_by_reading_count(tables.readings(spark, data_dir))


def rolling_mean_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-hour mean at every reading of every sensor."""
    return series.rolling_mean_per_sensor(tables.readings(spark, data_dir))


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive temperature readings above 8 °C per sensor."""
    return series.temperature_excursions(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than 20 minutes in each sensor's reporting."""
    return series.reporting_gaps(tables.readings(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of ten-minute slots with a reading, per registered sensor, for the data week."""
    return series.reporting_completeness(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir)
    )


def regular_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's values on a ten-minute grid, with short gaps bridged."""
    return series.regular_sensor_series(tables.readings(spark, data_dir))


def location_humidity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, extremes, median and mean of humidity per location."""
    return humidity.location_humidity_stats(tables.readings(spark, data_dir), tables.sensors(spark, data_dir))


def condensation_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which moisture could condense, per location."""
    return humidity.condensation_risk_report(tables.readings(spark, data_dir), tables.sensors(spark, data_dir))
