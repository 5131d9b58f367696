"""Reports about the moisture in warehouse locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.timeparse import utc_hour
from frostline.operators.series import timed
from frostline.schema import HUMIDITY, READING_COLUMNS, TEMPERATURE

#: Values that working probes report: °C from the first to the second, %RH above the first and up to the second.
PLAUSIBLE_TEMPERATURE = (-50.0, 50.0)
PLAUSIBLE_HUMIDITY = (0.0, 100.0)
#: The Magnus formula's constants for water vapour over water: a factor, and a temperature in °C.
MAGNUS_FACTOR = 17.62
MAGNUS_CELSIUS = 243.12

LOCATION_HUMIDITY_STATS_SQL = """
SELECT s.location, COUNT(*) AS reading_count, COUNT(r.value) AS value_count,
       MIN(r.value) AS min_humidity, MAX(r.value) AS max_humidity,
       MEDIAN(r.value) AS median_humidity, AVG(r.value) AS mean_humidity
FROM readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE s.sensor_type = 'humidity'
GROUP BY s.location
"""


def location_humidity_stats(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Counts, extremes, exact median and mean of humidity readings per location.

    A reading counts once for every registry row of its sensor. Nulls count as
    readings only, and NaN is above every number. Readings shrink to counts of
    equal values per sensor before they meet the registry. Probes report few
    different values, which is all that the median of a location has to hold.
    """
    counted = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", "value").agg(F.count("*").alias("n"))
    humid = sensors.where(F.col("sensor_type") == HUMIDITY).select("sensor_id", "location")
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    value_count = F.coalesce(F.sum(known), F.lit(0))
    return counted.join(humid, "sensor_id").groupBy("location").agg(
        F.sum("n").alias("reading_count"),
        value_count.alias("value_count"),
        F.min("value").alias("min_humidity"),
        F.max("value").alias("max_humidity"),
        F.percentile("value", F.lit(0.5), F.col("n")).alias("median_humidity"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(known)).alias("mean_humidity"),
    )


def condensation_risk_report(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Dew point per location and UTC hour, and whether the coldest reading reached it.

    Only hours with plausible readings of both kinds have a row. Equal readings
    and equal registry rows count once. Each sensor's hour becomes one row before
    the registry says which kind of sensor it is.
    """
    value = F.col("value")
    warm = value.between(*PLAUSIBLE_TEMPERATURE)
    humid = (value > PLAUSIBLE_HUMIDITY[0]) & (value <= PLAUSIBLE_HUMIDITY[1])
    rows = timed(readings).select(*READING_COLUMNS, "event_time").where(warm | humid).distinct()
    hours = rows.groupBy("sensor_id", utc_hour(F.col("event_time")).alias("window_start")).agg(
        F.count(F.when(warm, 1)).alias("warm_count"),
        F.sum(F.when(warm, value)).alias("warm_sum"),
        F.min(F.when(warm, value)).alias("warm_min"),
        F.count(F.when(humid, 1)).alias("humid_count"),
        F.sum(F.when(humid, value)).alias("humid_sum"),
    )
    kinds = sensors.where(F.col("sensor_type").isin(TEMPERATURE, HUMIDITY)).distinct()

    def of_kind(kind: str, column: str):
        return F.when(F.col("sensor_type") == kind, F.col(column))

    placed = hours.join(kinds, "sensor_id").groupBy("location", "window_start").agg(
        (F.sum(of_kind(TEMPERATURE, "warm_sum")) / F.nullif(F.sum(of_kind(TEMPERATURE, "warm_count")), F.lit(0))).alias(
            "mean_temperature"
        ),
        F.min(of_kind(TEMPERATURE, "warm_min")).alias("min_temperature"),
        (F.sum(of_kind(HUMIDITY, "humid_sum")) / F.nullif(F.sum(of_kind(HUMIDITY, "humid_count")), F.lit(0))).alias(
            "mean_humidity"
        ),
    )
    t = F.col("mean_temperature")
    g = F.log(F.col("mean_humidity") / 100) + MAGNUS_FACTOR * t / (MAGNUS_CELSIUS + t)
    both = placed.where(F.col("mean_temperature").isNotNull() & F.col("mean_humidity").isNotNull())
    report = both.withColumn("dew_point", MAGNUS_CELSIUS * g / (MAGNUS_FACTOR - g))
    return report.withColumn("condensation", F.col("min_temperature") <= F.col("dew_point"))
