"""Data-quality checks on the registry, the readings and the topic payloads.

The flagship join silently drops what does not match, fans out over repeated
registry rows and counts repeated readings again. These checks make each of
those effects visible. Counting checks pre-aggregate per key before any join,
and every deduplication is a grouping with map-side combining, so a key or a
group of copies holding a third of all rows stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.payload import payload_fields, payload_problem
from frostline.functions.timeparse import is_canonical_time
from frostline.schema import CELSIUS, HUMIDITY, READING_COLUMNS, RELATIVE_HUMIDITY, TEMPERATURE
from frostline.session import storage_root

# The unit each sensor type is expected to report.
EXPECTED_UNIT = {TEMPERATURE: CELSIUS, HUMIDITY: RELATIVE_HUMIDITY}
CANONICAL_UNITS = (CELSIUS, RELATIVE_HUMIDITY)

# Validation rule names, in the sorted order reasons are reported.
RULES = ("bad_timestamp", "bad_unit", "bad_value", "null_sensor_id", "unknown_sensor")

ORPHAN_READINGS_SQL = """
SELECT r.sensor_id, COUNT(*) AS reading_count
FROM readings r
WHERE r.sensor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id)
GROUP BY r.sensor_id
"""

SENSORS_WITHOUT_READINGS_SQL = """
SELECT DISTINCT s.sensor_id
FROM sensors s
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.sensor_id = s.sensor_id)
"""

DUPLICATE_SENSOR_IDS_SQL = """
SELECT sensor_id, COUNT(*) AS row_count,
       COUNT(DISTINCT location) AS distinct_locations,
       COALESCE(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), []) AS locations
FROM sensors
GROUP BY sensor_id
HAVING COUNT(*) >= 2
"""

REPEATED_READINGS_SQL = """
SELECT reading_id, SUM(n) AS row_count, COUNT(*) AS distinct_versions
FROM (SELECT reading_id, sensor_id, timestamp, value, unit, COUNT(*) AS n
      FROM readings GROUP BY reading_id, sensor_id, timestamp, value, unit)
GROUP BY reading_id
HAVING SUM(n) >= 2
"""

UNIT_TYPE_MISMATCH_SQL = """
SELECT r.reading_id, r.sensor_id, s.sensor_type, r.unit
FROM readings r
JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE s.sensor_type IN ('temperature', 'humidity')
  AND (r.unit IS NULL OR r.unit <> CASE s.sensor_type WHEN 'temperature' THEN '°C' ELSE '%RH' END)
"""

BATCH_DEDUP_READINGS_SQL = """
SELECT DISTINCT reading_id, sensor_id, timestamp, value, unit FROM readings
"""


def orphan_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Non-null reading sensor ids that match no registered id, with their row counts."""
    counts = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )
    return counts.join(sensors.select("sensor_id"), "sensor_id", "left_anti")


def sensors_without_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Registered sensor ids (once each) with no reading at all."""
    reporting = readings.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    return sensors.select("sensor_id").distinct().join(reporting, "sensor_id", "left_anti")


def duplicate_sensor_ids(sensors: DataFrame) -> DataFrame:
    """Sensor ids with two or more registry rows, with their distinct locations."""
    grouped = sensors.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("location")).alias("locations"),
    )
    return grouped.where(F.col("row_count") >= 2).select(
        "sensor_id",
        "row_count",
        F.size("locations").cast("long").alias("distinct_locations"),
        "locations",
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Reading ids with two or more rows, and how many distinct versions they carry."""
    versions = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("reading_id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.where(F.col("row_count") >= 2)


def _expected_unit(sensor_type: Column) -> Column:
    return F.when(sensor_type == F.lit(TEMPERATURE), F.lit(CELSIUS)).when(
        sensor_type == F.lit(HUMIDITY), F.lit(RELATIVE_HUMIDITY)
    )


def unit_type_mismatch(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Joined (reading, sensor row) pairs whose unit is not the one the sensor type implies."""
    typed = sensors.where(F.col("sensor_type").isin(*EXPECTED_UNIT)).select("sensor_id", "sensor_type")
    joined = readings.select("reading_id", "sensor_id", "unit").join(typed, "sensor_id")
    matches = F.coalesce(F.col("unit") == _expected_unit(F.col("sensor_type")), F.lit(False))
    return joined.where(~matches).select("reading_id", "sensor_id", "sensor_type", "unit")


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading row (all five columns; null equals null, NaN equals NaN)."""
    return readings.select(*READING_COLUMNS).distinct()


def validation_reasons(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading with ``reasons``: the sorted list of validation rules it breaks.

    Rules: ``null_sensor_id``; ``unknown_sensor`` (no exact registry match);
    ``bad_timestamp`` (not exactly ``YYYY-MM-DDTHH:MM:SSZ`` naming a real time);
    ``bad_value`` (null or NaN); ``bad_unit`` (not exactly °C or %RH).
    """
    storage_root(readings.sparkSession)
    # Checkpointed, so that Spark can split a sensor with very many readings in the join.
    known = sensors.select("sensor_id").where("sensor_id IS NOT NULL").distinct().checkpoint()
    known = known.withColumn("registered", F.lit(True))
    flagged = readings.select(*READING_COLUMNS).join(known, "sensor_id", "left")
    value = F.col("value")
    checks = {
        "bad_timestamp": ~is_canonical_time(F.col("timestamp")),
        "bad_unit": ~F.coalesce(F.col("unit").isin(*CANONICAL_UNITS), F.lit(False)),
        "bad_value": value.isNull() | F.coalesce(F.isnan(value), F.lit(False)),
        "null_sensor_id": F.col("sensor_id").isNull(),
        "unknown_sensor": F.col("sensor_id").isNotNull() & F.col("registered").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[rule], F.lit(rule)) for rule in RULES]), lambda r: r.isNotNull()
    )
    return flagged.select(*READING_COLUMNS, reasons.alias("reasons"))


def payload_quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object: partition, offset, reason, raw value."""
    return (
        messages.select("partition", "offset", "value", payload_problem(F.col("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "value")
    )


def payload_field_report(messages: DataFrame) -> DataFrame:
    """Which fields the payloads carry, with which kinds of value, how often, and from when to when.

    Only payloads that are one JSON object count, repeated messages each time. A
    message counts once for each name and kind, even if it repeats the name.
    ``expected`` tells whether readings have a field of exactly that name.
    """
    readable = messages.where(payload_problem(F.col("value")).isNull())
    found = readable.select("timestamp", F.explode(payload_fields(F.col("value"))).alias("found"))
    name = F.regexp_extract("found", "(?s)^[a-z]+:(.*)", 1)
    return (
        found.groupBy(name.alias("field"), F.substring_index("found", ":", 1).alias("kind"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("expected", F.col("field").isin(READING_COLUMNS))
    )
