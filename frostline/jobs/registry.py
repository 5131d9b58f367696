"""Jobs on the sensor registry through time, and reports about single probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.jobs.workspace import new_workspace
from frostline.operators import placements, probes, registry
from frostline.plans.tables import materialize
from frostline.sources import tables


def sensor_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods each sensor spent in each location, as one registry export replaced another."""
    return placements.sensor_placement_history(tables.load(spark, data_dir, tables.REGISTRY_BATCHES))


def readings_placed_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the location its sensor had when it was taken."""
    return placements.readings_placed_in_time(
        tables.readings(spark, data_dir), tables.load(spark, data_dir, tables.REGISTRY_BATCHES)
    )


def sensor_excursion_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that each temperature sensor spent above 8 °C per day, between readings too."""
    return probes.sensor_excursion_minutes(tables.readings(spark, data_dir), tables.sensors(spark, data_dir))


def probe_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature probes against the others in their location, to find those that need recalibration."""
    return probes.probe_drift_report(tables.readings(spark, data_dir), tables.sensors(spark, data_dir))


def registry_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry in canonical form, and rows that can't be read in a quarantine table; return the former."""
    ws = new_workspace(spark, "registry")
    clean, unreadable = registry.split_registry(tables.sensors(spark, data_dir))
    materialize(unreadable, "sensors_quarantine", ws.database, "Registry rows without a readable location or type")
    return materialize(clean, "sensors_clean", ws.database, "Sensor registry in canonical form")
