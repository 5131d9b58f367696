"""Where sensors were, from successive exports of the registry, and where readings were taken.

Every export is the whole registry at its time and replaces the one before. Most
sensors stay put for many exports, so the exports shrink to one row for each
stay: a history that grows with moves, not with exports. Readings then find
their location by joining the stay that holds their measurement time, which is
an equality on the sensor and a range on the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.series import with_event_time

SENSOR_PLACEMENT_HISTORY_SQL = """
WITH exports AS (SELECT DISTINCT loaded_at FROM registry_batches),
placed AS (SELECT DISTINCT sensor_id, location, loaded_at FROM registry_batches),
numbered AS (
  SELECT p.*, (SELECT COUNT(*) FROM exports e WHERE e.loaded_at <= p.loaded_at) AS export_number
  FROM placed p
),
stays AS (
  SELECT *, export_number - ROW_NUMBER() OVER (PARTITION BY sensor_id, location ORDER BY loaded_at) AS stay
  FROM numbered
)
SELECT sensor_id, location, MIN(loaded_at) AS valid_from,
       (SELECT MIN(e.loaded_at) FROM exports e WHERE e.loaded_at > MAX(s.loaded_at)) AS valid_to
FROM stays s
GROUP BY sensor_id, location, stay
"""


def sensor_placement_history(exports: DataFrame) -> DataFrame:
    """One row per sensor, location and unbroken run of exports that have the sensor there.

    ``valid_from`` is when the run's first export was loaded and ``valid_to``
    when the first one after it was; null while the run lasts. A missing export
    row ends a run, a null location is one of its own, and repeated rows count
    once. Rows without a load time belong to no export.
    """
    loaded = exports.where(F.col("loaded_at").isNotNull())
    # one row for each export, however many sensors it lists
    in_order = Window.orderBy("loaded_at")
    sequence = loaded.select("loaded_at").distinct().select(
        "loaded_at",
        F.row_number().over(in_order).alias("export"),
        F.lead("loaded_at").over(in_order).alias("replaced_at"),
    )
    placed = loaded.select("sensor_id", "location", "loaded_at").distinct().join(sequence, "loaded_at")
    of_place = Window.partitionBy("sensor_id", "location").orderBy("export")
    stays = placed.withColumn("stay", F.col("export") - F.row_number().over(of_place))
    return stays.groupBy("sensor_id", "location", "stay").agg(
        F.min("loaded_at").alias("valid_from"), F.max_by("replaced_at", "export").alias("valid_to")
    ).drop("stay")


def readings_placed_in_time(readings: DataFrame, exports: DataFrame) -> DataFrame:
    """Each reading with every location its sensor had in the export in force when it was taken.

    A reading whose sensor that export lacks, or whose time is missing or before
    the first export, has one row that is not ``placed``.
    """
    stays = sensor_placement_history(exports).select(
        F.col("sensor_id").alias("placed_sensor"), "location", "valid_from", "valid_to", F.lit(True).alias("found")
    )
    timed = with_event_time(readings).select("reading_id", "sensor_id", "event_time", "value")
    in_force = (
        (F.col("sensor_id") == F.col("placed_sensor"))
        & (F.col("event_time") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to")))
    )
    return timed.join(stays, in_force, "left").select(
        "reading_id",
        "sensor_id",
        "event_time",
        "value",
        "location",
        F.coalesce("found", F.lit(False)).alias("placed"),
    )
