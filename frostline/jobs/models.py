"""Jobs for the learned models: sensor types, profile clusters, anomaly scores, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.jobs.workspace import new_workspace
from frostline.operators import models
from frostline.plans.tables import materialize
from frostline.sources import tables


def sensor_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a type classifier on registry labels, store it and its accuracy, return predictions."""
    ws = new_workspace(spark, "type-model")
    predictions, metrics = models.classify_sensor_types(
        tables.readings(spark, data_dir), tables.sensors(spark, data_dir), model_path=ws.path("model")
    )
    stored = materialize(metrics, "type_model_accuracy", ws.database, "Accuracy on training and held-out sensors")
    stored.show(truncate=False)
    return materialize(predictions, "sensor_type_predictions", ws.database, "Predicted sensor types")


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster temperature sensors by their median temperature per hour of day.

    Each sensor comes with the sorted list of locations the registry gives it,
    so clusters can be read as rooms and probes that behave alike.
    """
    sensors = tables.sensors(spark, data_dir)
    profiles = models.daily_profiles(tables.readings(spark, data_dir), sensors)
    clusters = models.cluster_profiles(profiles)
    places = sensors.groupBy("sensor_id").agg(F.array_sort(F.collect_set("location")).alias("locations"))
    return clusters.join(places, "sensor_id", "left").select("sensor_id", "locations", "cluster", "mean_level")


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score of every timed reading against its own sensor's history."""
    return models.anomaly_scores(tables.readings(spark, data_dir))


def temperature_forecast_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-median forecast of next day's hourly maximum temperature per location."""
    return models.forecast_hourly_max(tables.readings(spark, data_dir), tables.sensors(spark, data_dir))
