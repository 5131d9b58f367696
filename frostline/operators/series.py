"""Per-sensor time series: hourly maxima, latest state, smoothing, runs, gaps, completeness.

Ordered per-sensor computations (trailing-hour means, runs of consecutive
readings, gaps between neighbouring times) would naturally be one window per
sensor. One sensor may send a third of all readings, so such a window would
put a third of the data into one task. Instead every ordered computation here
is split into **one-second buckets** per sensor:

* inside a bucket, a window over ``(sensor_id, second)`` does the row-level
  work; a bucket holds at most one second of one sensor's readings;
* across buckets, a small per-bucket summary (one row per sensor and second
  that has data) carries what earlier buckets contribute: a running count, the
  last time seen, the sum over the trailing hour. Carries are computed in two
  levels (hours per sensor, then seconds within the hour), so no window holds
  more than one sensor's hours or one sensor-hour of seconds, however long
  the data's time span and however many readings a sensor sent;
* the carry is joined back on ``(sensor_id, second)``, a key with no hot value.

Measurement times come from :func:`frostline.functions.timeparse.parse_event_time`;
rows whose time does not parse are left out of every time-based result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.timeparse import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_second,
    parse_event_time,
    utc_day,
    utc_hour,
)
from frostline.operators.flagship import temperature_sensors

SLOTS_PER_DAY = 144
SLOT_MICROS = 10 * MICROS_PER_MINUTE


def with_event_time(readings: DataFrame) -> DataFrame:
    """Readings plus ``event_time``, the parsed UTC measurement time (null when unparsable)."""
    return readings.withColumn("event_time", parse_event_time(F.col("timestamp")))


def timed(readings: DataFrame) -> DataFrame:
    """Readings with a sensor id and a parsable measurement time."""
    return with_event_time(readings).where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    )


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.coalesce(F.isnan(value), F.lit(False))


def timestamp_normalize(readings: DataFrame) -> DataFrame:
    """``reading_id, timestamp, event_time`` for every reading, repeats kept."""
    return with_event_time(readings).select("reading_id", "timestamp", "event_time")


def hourly_max_temperature_by_location(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Maximum temperature per location and UTC hour (window_start).

    Readings are reduced to one partial maximum per (sensor_id, hour) before
    meeting the registry, as in the flagship plan.
    """
    per_sensor_hour = (
        timed(readings)
        .groupBy("sensor_id", utc_hour(F.col("event_time")).alias("window_start"))
        .agg(F.max("value").alias("hour_max"))
    )
    placed = per_sensor_hour.join(
        temperature_sensors(sensors).select("sensor_id", "location"), "sensor_id"
    )
    return placed.groupBy("location", "window_start").agg(
        F.max("hour_max").alias("max_temperature")
    )


def latest_reading_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the greatest event_time.

    Ties go to the greatest reading_id, then the greatest value (nulls lowest,
    NaN highest), then the greatest unit (nulls lowest): exactly the ordering
    of a struct in Spark, so one partial ``max`` per sensor does it.
    """
    best = timed(readings).groupBy("sensor_id").agg(
        F.max(F.struct("event_time", "reading_id", "value", "unit")).alias("best")
    )
    return best.select(
        "sensor_id",
        F.col("best.event_time").alias("event_time"),
        F.col("best.reading_id").alias("reading_id"),
        F.col("best.value").alias("value"),
        F.col("best.unit").alias("unit"),
    )


def rolling_mean_per_sensor(readings: DataFrame, span_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Mean of each sensor's finite values in the trailing window (t - span, t] at every reading.

    With t in second s, the window splits into three parts:

    * whole seconds s - span + 1 .. s - 1, summed from the per-second summary
      with a range frame, in span-wide buckets that also hold the previous
      bucket's seconds, so no window holds more than two spans of seconds;
    * the part of second s up to t;
    * the part of second s - span after t - span.

    The last two come from one window over ``(sensor_id, second)``: every
    reading enters its own second as itself, and the second ``span`` later as
    a context row shifted by ``span``. Ordered by (shifted) time, a running
    sum of own rows gives the part up to t, and the context rows not yet
    passed give the part after t - span. Each reading thus crosses one large
    shuffle.
    """
    span_seconds = span_micros // MICROS_PER_SECOND
    if span_seconds * MICROS_PER_SECOND != span_micros or span_seconds < 1:
        raise ValueError("span must be a whole number of seconds")
    finite = _finite(F.col("value"))
    rows = timed(readings).select(
        "reading_id",
        "sensor_id",
        "event_time",
        "value",
        F.unix_micros("event_time").alias("micros"),
        epoch_second(F.col("event_time")).alias("second"),
        F.when(finite, 1).otherwise(0).alias("n"),
        F.when(finite, F.col("value")).otherwise(0.0).alias("v"),
    )
    per_second = rows.groupBy("sensor_id", "second").agg(F.sum("n").alias("s_n"), F.sum("v").alias("s_v"))
    # Seconds are grouped in buckets of one span; each bucket also holds the previous
    # bucket's seconds as context, which is all a span-long frame can reach.
    bucket = F.floor(F.col("second") / F.lit(span_seconds))
    placed = F.explode(
        F.array(
            F.struct(bucket.alias("bucket"), F.lit(False).alias("is_context")),
            F.struct((bucket + 1).alias("bucket"), F.lit(True).alias("is_context")),
        )
    ).alias("p")
    whole = Window.partitionBy("sensor_id", "bucket").orderBy("second").rangeBetween(-(span_seconds - 1), -1)
    whole_seconds = (
        per_second.select("*", placed)
        .select("sensor_id", "second", "s_n", "s_v", "p.*")
        .select(
            "sensor_id",
            "second",
            "is_context",
            F.coalesce(F.sum("s_n").over(whole), F.lit(0)).alias("whole_n"),
            F.coalesce(F.sum("s_v").over(whole), F.lit(0.0)).alias("whole_v"),
        )
        .where(~F.col("is_context"))
        .drop("is_context")
    )
    # Each reading becomes two records in one pass: itself, and its shifted context copy.
    own = F.struct(
        F.col("second").alias("second"),
        F.col("micros").alias("micros"),
        F.col("n").alias("own_n"),
        F.col("v").alias("own_v"),
        F.lit(0).alias("ctx_n"),
        F.lit(0.0).alias("ctx_v"),
        F.lit(False).alias("is_context"),
    )
    shifted = F.struct(
        (F.col("second") + F.lit(span_seconds)).alias("second"),
        (F.col("micros") + F.lit(span_micros)).alias("micros"),
        F.lit(0).alias("own_n"),
        F.lit(0.0).alias("own_v"),
        F.col("n").alias("ctx_n"),
        F.col("v").alias("ctx_v"),
        F.lit(True).alias("is_context"),
    )
    both = (
        rows.select("sensor_id", "reading_id", "event_time", "value", F.explode(F.array(own, shifted)).alias("r"))
        .select("sensor_id", "reading_id", "event_time", "value", "r.*")
        .where(~F.col("is_context") | (F.col("ctx_n") > 0))
    )
    in_second = Window.partitionBy("sensor_id", "second").orderBy("micros")
    upto = in_second.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = in_second.rangeBetween(1, Window.unboundedFollowing)
    scanned = both.select(
        "*",
        F.sum("own_n").over(upto).alias("upto_n"),
        F.sum("own_v").over(upto).alias("upto_v"),
        F.coalesce(F.sum("ctx_n").over(after), F.lit(0)).alias("tail_n"),
        F.coalesce(F.sum("ctx_v").over(after), F.lit(0.0)).alias("tail_v"),
    ).where(~F.col("is_context"))
    result = scanned.join(whole_seconds, ["sensor_id", "second"], "left")
    count = (F.col("upto_n") + F.col("tail_n") + F.coalesce("whole_n", F.lit(0))).cast("long")
    total = F.col("upto_v") + F.col("tail_v") + F.coalesce("whole_v", F.lit(0.0))
    return result.select(
        "reading_id",
        "sensor_id",
        "event_time",
        "value",
        count.alias("rolling_count"),
        F.when(count > 0, total / count).alias("rolling_mean"),
    )


def _with_carry(rows: DataFrame, summary: DataFrame) -> DataFrame:
    return rows.join(summary, ["sensor_id", "second"], "left")


SECONDS_PER_BUCKET = 3600


def _sum_before(per_second: DataFrame, value: str, out: str) -> DataFrame:
    """Per (sensor_id, second): the sum of ``value`` over the sensor's earlier seconds.

    Two levels, so that no window holds more than one sensor-hour of seconds
    or one sensor's hours: the total of earlier hours plus the total of
    earlier seconds in the same hour.
    """
    hourly = per_second.withColumn("bucket", F.floor(F.col("second") / SECONDS_PER_BUCKET))
    per_bucket = hourly.groupBy("sensor_id", "bucket").agg(F.sum(value).alias("bucket_total"))
    earlier_buckets = Window.partitionBy("sensor_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before_bucket = per_bucket.select(
        "sensor_id",
        "bucket",
        F.coalesce(F.sum("bucket_total").over(earlier_buckets), F.lit(0)).alias("before_bucket"),
    )
    earlier_seconds = Window.partitionBy("sensor_id", "bucket").orderBy("second").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = hourly.select(
        "sensor_id", "bucket", "second", F.coalesce(F.sum(value).over(earlier_seconds), F.lit(0)).alias("within")
    )
    return within.join(before_bucket, ["sensor_id", "bucket"]).select(
        "sensor_id", "second", (F.col("before_bucket") + F.col("within")).alias(out)
    )


def temperature_excursions(
    readings: DataFrame, sensors: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Maximal runs of consecutive readings above ``threshold`` per temperature sensor.

    Readings are ordered by (event_time, reading_id, value). Every reading
    above the threshold belongs to the run identified by the number of
    not-above readings before it; that count is a per-second running count
    plus a carried count of all earlier seconds.
    """
    ids = temperature_sensors(sensors).select("sensor_id")  # repeats don't matter, and Spark can split this join
    rows = (
        timed(readings)
        .where(_finite(F.col("value")))
        .join(ids, "sensor_id", "left_semi")
        .select(
            "sensor_id",
            "event_time",
            "reading_id",
            "value",
            epoch_second(F.col("event_time")).alias("second"),
            (F.col("value") > F.lit(threshold)).alias("above"),
        )
    )
    in_second = Window.partitionBy("sensor_id", "second").orderBy(
        "event_time", "reading_id", "value"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("local_below", F.sum(F.when(F.col("above"), 0).otherwise(1)).over(in_second))
    # The windowed rows are already partitioned by (sensor_id, second): summarizing them
    # needs no new shuffle, and the readings are read once for both uses.
    per_second = local.groupBy("sensor_id", "second").agg(F.count_if(~F.col("above")).alias("n_below"))
    carry = _sum_before(per_second, "n_below", "below_before")
    runs = _with_carry(local.where("above"), carry).withColumn(
        "run", F.col("below_before") + F.col("local_below")
    )
    return runs.groupBy("sensor_id", "run").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("value").alias("peak_value"),
    ).drop("run")


def reporting_gaps(readings: DataFrame, gap_micros: int = 20 * MICROS_PER_MINUTE) -> DataFrame:
    """Pairs of neighbouring distinct reading times of a sensor more than ``gap`` apart.

    Two times in the same stretch as long as the gap are never too far apart, so
    a gap runs from the last time of one stretch to the first of the sensor's
    next. Readings are reduced to these two times before any shuffle, and a
    window holds one row for each stretch with readings, however many they are.
    """
    micros = F.unix_micros("event_time")
    stretches = (
        timed(readings)
        .select("sensor_id", micros.alias("micros"), (micros - F.pmod(micros, F.lit(gap_micros))).alias("stretch"))
        .groupBy("sensor_id", "stretch")
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    )
    earlier = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    gaps = stretches.withColumn("before", earlier).where(F.col("first") - F.col("before") > F.lit(gap_micros))
    return gaps.select(
        "sensor_id",
        F.timestamp_micros("before").alias("gap_start"),
        F.timestamp_micros("first").alias("gap_end"),
        F.floor((F.col("first") - F.col("before")) / F.lit(MICROS_PER_SECOND)).cast("long").alias("gap_seconds"),
    )


def reporting_completeness(
    readings: DataFrame,
    sensors: DataFrame,
    first_day: dt.date = dt.date(2024, 1, 15),
    last_day: dt.date = dt.date(2024, 1, 21),
) -> DataFrame:
    """Share of each registered sensor's 144 ten-minute slots per UTC day with a reading."""
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    sensor_days = sensors.select("sensor_id").distinct().select(
        "sensor_id", F.explode(days).alias("day")
    )
    slots = (
        timed(readings)
        .select(
            "sensor_id",
            utc_day(F.col("event_time")).alias("day"),
            F.floor(F.unix_micros("event_time") / F.lit(SLOT_MICROS)).alias("slot"),
        )
        .where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .distinct()
        .groupBy("sensor_id", "day")
        .agg(F.count(F.lit(1)).alias("slots_reported"))
    )
    joined = sensor_days.join(slots, ["sensor_id", "day"], "left")
    reported = F.coalesce(F.col("slots_reported"), F.lit(0)).cast("long")
    return joined.select(
        "sensor_id",
        "day",
        reported.alias("slots_reported"),
        (reported / F.lit(float(SLOTS_PER_DAY))).alias("completeness"),
    )


def with_next(points: DataFrame, gap_micros: int) -> DataFrame:
    """Each instant of a sensor with the next one, if that is at most ``gap_micros`` later.

    ``points`` has ``sensor_id, begin`` (microseconds) and ``value``; of several
    values at one instant the largest counts. The result adds ``end`` and
    ``end_value``, both null before a longer silence.

    Rows are dealt by sensor and hour (or gap, if that is longer). A neighbour
    within the gap is then in the same bucket or the first of the next, so no
    window holds more than an hour of one sensor.
    """
    width = max(gap_micros, MICROS_PER_HOUR)
    rows = points.select("sensor_id", F.floor(F.col("begin") / width).alias("bucket"), "begin", "value")
    # dealt anew, since after a join on the sensor alone all buckets of a sensor would stay in one task
    largest = rows.repartition("sensor_id", "bucket").groupBy("sensor_id", "bucket", "begin").agg(
        F.max("value").alias("value")
    )
    first = largest.groupBy("sensor_id", (F.col("bucket") - 1).alias("bucket")).agg(
        F.min(F.struct("begin", "value")).alias("next_first")
    )
    in_bucket = Window.partitionBy("sensor_id", "bucket").orderBy("begin")
    linked = (
        largest.withColumn("next", F.lead(F.struct("begin", "value")).over(in_bucket))
        .join(first, ["sensor_id", "bucket"], "left")
        .withColumn("next", F.coalesce("next", "next_first"))
    )
    near = F.when(F.col("next.begin") - F.col("begin") <= gap_micros, F.col("next"))
    return linked.select(
        "sensor_id", "begin", "value", near["begin"].alias("end"), near["value"].alias("end_value")
    )


def regular_sensor_series(
    readings: DataFrame,
    step_micros: int = SLOT_MICROS,
    gap_micros: int = 20 * MICROS_PER_MINUTE,
    first_day: dt.date = dt.date(2024, 1, 15),
    last_day: dt.date = dt.date(2024, 1, 21),
) -> DataFrame:
    """Every sensor's value at each tick of a regular grid: ``sensor_id, tick, value, measured``.

    Ticks are ``step_micros`` apart from midnight UTC, so the step must divide a
    day. A tick takes the reading at that very instant, or else lies on the
    straight line between its neighbours if these are at most ``gap_micros``
    apart. Other ticks have no row. Infinite values and NaN don't count.
    """
    if step_micros <= 0 or (SECONDS_PER_DAY * MICROS_PER_SECOND) % step_micros:
        raise ValueError(f"a step of {step_micros} microseconds does not divide a day")
    epoch, one_day = dt.date(1970, 1, 1), SECONDS_PER_DAY * MICROS_PER_SECOND
    since, until = (first_day - epoch).days * one_day, ((last_day - epoch).days + 1) * one_day
    begin, end = F.col("begin"), F.col("end")
    points = (
        timed(readings)
        .where(F.abs("value") < F.lit(float("inf")))  # false for NaN, which is the largest value
        .select("sensor_id", F.unix_micros("event_time").alias("begin"), "value")
        .where(begin.between(since - gap_micros, until + gap_micros))
    )
    step = F.lit(step_micros)
    # up to the next reading, which has a tick of its own
    last = F.greatest(begin, F.coalesce(end - 1, begin))
    first_tick = F.greatest(F.ceil(begin / step), F.lit(since // step_micros))
    last_tick = F.least(F.floor(last / step), F.lit(until // step_micros - 1))
    ticks = (
        with_next(points, gap_micros)
        .where(first_tick <= last_tick)
        .select("*", F.explode(F.sequence(first_tick, last_tick)).alias("number"))
        .withColumn("at", F.col("number") * step)
    )
    measured = F.col("at") == begin
    share = (F.col("at") - begin) / (end - begin)
    return ticks.select(
        "sensor_id",
        F.timestamp_micros("at").alias("tick"),
        F.when(measured, F.col("value")).otherwise(F.col("value") * (1 - share) + F.col("end_value") * share).alias("value"),
        measured.alias("measured"),
    )
