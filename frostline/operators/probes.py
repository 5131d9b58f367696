"""Reports about temperature probes: time spent too warm, and drift against their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.timeparse import MICROS_PER_MINUTE, SECONDS_PER_DAY
from frostline.operators.flagship import temperature_sensors
from frostline.operators.series import SLOT_MICROS, timed, with_next
from frostline.schema import READING_COLUMNS

MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
#: Sensors that a location needs in a slot before one can be compared with the others.
LEAST_SENSORS = 3


def _finite_temperatures(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings of temperature sensors with a measurement time and a finite value."""
    finite = F.abs("value") < F.lit(float("inf"))  # false for NaN, which is the largest value
    ids = temperature_sensors(sensors).select("sensor_id")
    return timed(readings).where(finite).join(ids, "sensor_id", "left_semi")


def sensor_excursion_minutes(
    readings: DataFrame, sensors: DataFrame, threshold: float = 8.0, gap_micros: int = 20 * MICROS_PER_MINUTE
) -> DataFrame:
    """Minutes per sensor and UTC day that were observed, and that were above ``threshold``.

    Temperature follows a straight line between neighbouring readings at most
    ``gap_micros`` apart; longer silences are unobserved. Of several readings at
    one instant the largest counts.
    """
    points = _finite_temperatures(readings, sensors).select(
        "sensor_id", F.unix_micros("event_time").alias("begin"), "value"
    )
    linked = with_next(points, gap_micros).where(F.col("end").isNotNull())
    days = F.sequence(F.floor(F.col("begin") / MICROS_PER_DAY), F.floor((F.col("end") - 1) / MICROS_PER_DAY))
    cut = linked.select("*", F.explode(days).alias("day"))
    cut_begin = F.greatest("begin", F.col("day") * MICROS_PER_DAY)
    cut_end = F.least("end", (F.col("day") + 1) * MICROS_PER_DAY)

    def at(time):
        """The temperature that the line has at a time, halved so that differences can't overflow."""
        share = (time - F.col("begin")) / (F.col("end") - F.col("begin"))
        return F.col("value") / 2 * (1 - share) + F.col("end_value") / 2 * share

    parts = cut.select(
        "sensor_id",
        "day",
        ((cut_end - cut_begin) / MICROS_PER_MINUTE).alias("minutes"),
        F.least(at(cut_begin), at(cut_end)).alias("low"),
        F.greatest(at(cut_begin), at(cut_end)).alias("high"),
    )
    limit = threshold / 2
    above = (
        F.when(F.col("high") <= limit, 0.0)
        .when(F.col("low") >= limit, 1.0)
        .otherwise((F.col("high") - limit) / (F.col("high") - F.col("low")))
    )
    return parts.groupBy("sensor_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.sum("minutes").alias("observed_minutes"), F.sum(F.col("minutes") * above).alias("minutes_above")
    )


def probe_drift_report(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """How far each temperature probe usually reads from the others in its location.

    In every ten-minute slot a sensor has the median of its values, and a
    location with three sensors or more has the median of theirs. A sensor's
    drift is the median of its distances from that level. Equal rows count once.

    Exact medians merge counts of equal values before and after the shuffle, and
    measured values repeat, so neither a location nor a chatty sensor is gathered
    value by value.
    """
    rows = _finite_temperatures(readings, sensors).select(*READING_COLUMNS, "event_time").distinct()
    slot = F.floor(F.unix_micros("event_time") / SLOT_MICROS).alias("slot")
    of_sensor = rows.groupBy("sensor_id", slot).agg(F.median("value").alias("slot_value"))
    places = temperature_sensors(sensors).select("sensor_id", "location").distinct()
    placed = of_sensor.join(places, "sensor_id")
    levels = (
        placed.groupBy(F.col("location").alias("level_location"), F.col("slot").alias("level_slot"))
        .agg(F.median("slot_value").alias("level"), F.count("*").alias("n_sensors"))
        .where(F.col("n_sensors") >= LEAST_SENSORS)
    )
    same = F.col("location").eqNullSafe(F.col("level_location")) & (F.col("slot") == F.col("level_slot"))
    offsets = placed.join(levels, same).select("location", "sensor_id", (F.col("slot_value") - F.col("level")).alias("offset"))
    return offsets.groupBy("location", "sensor_id").agg(
        F.count("*").alias("slots"), F.median("offset").alias("median_offset")
    )
