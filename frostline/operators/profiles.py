"""Statistics of readings and of the sensor registry, per location and type.

Every join of readings to the registry follows the flagship rule (inner, exact
``sensor_id``, no deduplication). Wherever the statistic is distributive
(counts, sums, min, max) the readings are first reduced to one partial row per
``sensor_id``; the partial aggregate combines map-side, so a hot sensor costs
no more than any other, and the join meets one row per sensor id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.flagship import temperature_sensors
from frostline.schema import HUMIDITY, TEMPERATURE

# Expected value range per sensor type, bounds included (°C and % relative humidity).
EXPECTED_RANGES = {TEMPERATURE: (-5.0, 10.0), HUMIDITY: (30.0, 70.0)}

READING_STATS_BY_LOCATION_TYPE_SQL = """
SELECT s.location, s.sensor_type,
       COUNT(*) AS reading_count,
       COUNT(r.value) AS value_count,
       MIN(r.value) AS min_value,
       MAX(r.value) AS max_value,
       AVG(r.value) AS mean_value
FROM readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
GROUP BY s.location, s.sensor_type
"""

LOCATION_SENSOR_COUNTS_SQL = """
SELECT location, sensor_type,
       COUNT(DISTINCT sensor_id) AS sensor_count,
       COUNT(*) AS row_count
FROM sensors
GROUP BY location, sensor_type
"""

RANGE_VIOLATIONS_BY_LOCATION_SQL = """
SELECT s.location, s.sensor_type,
       SUM(CASE WHEN r.value IS NOT NULL AND NOT isnan(r.value) AND (
                 (s.sensor_type = 'temperature' AND (r.value < -5.0 OR r.value > 10.0)) OR
                 (s.sensor_type = 'humidity' AND (r.value < 30.0 OR r.value > 70.0)))
                THEN 1 ELSE 0 END) AS out_of_range,
       SUM(CASE WHEN isnan(r.value) THEN 1 ELSE 0 END) AS nan_count,
       SUM(CASE WHEN r.value IS NULL THEN 1 ELSE 0 END) AS null_count,
       COUNT(*) AS total
FROM readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE s.sensor_type IN ('temperature', 'humidity')
GROUP BY s.location, s.sensor_type
"""

TOP_SENSORS_BY_READING_COUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY reading_count DESC, sensor_id) AS INTEGER) AS rank,
       sensor_id, reading_count
FROM (SELECT sensor_id, COUNT(*) AS reading_count
      FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
ORDER BY reading_count DESC, sensor_id
LIMIT 10
"""

MAX_TEMPERATURE_WITH_SENSOR_SQL = """
WITH kept AS (
  SELECT s.location, r.value, r.sensor_id, r.timestamp, r.reading_id
  FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
  WHERE s.sensor_type = 'temperature'
), top AS (
  SELECT location, MAX(value) AS max_temperature FROM kept GROUP BY location
), pick AS (
  SELECT k.location, k.sensor_id, k.timestamp, k.reading_id,
         ROW_NUMBER() OVER (PARTITION BY k.location
                            ORDER BY k.sensor_id, k.timestamp NULLS LAST, k.reading_id) AS rn
  FROM kept k JOIN top t ON k.location IS NOT DISTINCT FROM t.location
  WHERE k.value = t.max_temperature
)
SELECT t.location, t.max_temperature, p.sensor_id, p.timestamp, p.reading_id
FROM top t LEFT JOIN pick p ON t.location IS NOT DISTINCT FROM p.location AND p.rn = 1
"""


def _is_nan(value) -> F.Column:
    return F.coalesce(F.isnan(value), F.lit(False))


def reading_stats_by_location_type(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per (location, sensor_type): reading_count, value_count, min, max and mean of values."""
    value = F.col("value")
    per_sensor = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(value).alias("n_values"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
            F.sum(value).alias("total"),
        )
    )
    joined = per_sensor.join(sensors.select("sensor_id", "location", "sensor_type"), "sensor_id")
    n_values = F.sum("n_values")
    return joined.groupBy("location", "sensor_type").agg(
        F.sum("n_rows").alias("reading_count"),
        n_values.alias("value_count"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        F.when(n_values > 0, F.sum("total") / n_values).alias("mean_value"),
    )


def location_sensor_counts(sensors: DataFrame) -> DataFrame:
    """Per (location, sensor_type) of the registry: distinct sensor ids and rows."""
    return sensors.groupBy("location", "sensor_type").agg(
        F.countDistinct("sensor_id").alias("sensor_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def range_violations_by_location(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per (location, type): values outside the type's range, NaN, null and all pairs."""
    value = F.col("value")
    finite = value.isNotNull() & ~_is_nan(value)
    outside = {
        kind: finite & ((value < F.lit(lo)) | (value > F.lit(hi)))
        for kind, (lo, hi) in EXPECTED_RANGES.items()
    }
    per_sensor = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count_if(outside[TEMPERATURE]).alias("out_temperature"),
            F.count_if(outside[HUMIDITY]).alias("out_humidity"),
            F.count_if(_is_nan(value)).alias("n_nan"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    typed = sensors.where(F.col("sensor_type").isin(*EXPECTED_RANGES)).select(
        "sensor_id", "location", "sensor_type"
    )
    joined = per_sensor.join(typed, "sensor_id")
    out_of_range = F.when(
        F.col("sensor_type") == F.lit(TEMPERATURE), F.col("out_temperature")
    ).otherwise(F.col("out_humidity"))
    return joined.groupBy("location", "sensor_type").agg(
        F.sum(out_of_range).alias("out_of_range"),
        F.sum("n_nan").alias("nan_count"),
        F.sum("n_null").alias("null_count"),
        F.sum("n_rows").alias("total"),
    )


def top_sensors_by_reading_count(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sensor ids with the most readings, ranked 1..k, ties by smaller id."""
    counts = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )
    order = [F.col("reading_count").desc(), F.col("sensor_id").asc()]
    top = counts.orderBy(*order).limit(k)
    # The window runs over at most k rows left after the distributed top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sensor_id",
        "reading_count",
    )


def max_temperature_with_sensor(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per location: max temperature and the reading that reached it.

    Ties go to the smallest sensor_id, then the smallest timestamp text (nulls
    last), then the smallest reading_id; NaN counts as the highest value. The
    readings are read once and reduced to the best of each sensor before any
    shuffle; the registry meets one row per sensor. A location whose sensors
    have no values keeps a row of nulls.
    """
    falling = [~F.isnan("value"), -F.col("value")]
    rest = [F.col("timestamp").isNull(), F.col("timestamp"), F.col("reading_id"), F.col("value")]
    names = ["is_number", "falling", "no_time", "timestamp", "reading_id", "value"]
    reading = F.struct(*(c.alias(n) for c, n in zip([*falling, *rest], names)))
    best = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.min(F.when(F.col("value").isNotNull(), reading)).alias("best"))
    )
    placed = best.join(temperature_sensors(sensors).select("sensor_id", "location"), "sensor_id")
    fields = [F.col("best.is_number"), F.col("best.falling"), F.col("sensor_id"), F.col("best")]
    top = placed.groupBy("location").agg(F.min(F.when(F.col("best").isNotNull(), F.struct(*fields))).alias("top"))
    return top.select(
        "location",
        F.col("top.best.value").alias("max_temperature"),
        F.col("top.sensor_id").alias("sensor_id"),
        F.col("top.best.timestamp").alias("timestamp"),
        F.col("top.best.reading_id").alias("reading_id"),
    )
