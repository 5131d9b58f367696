"""Bounded-memory summaries: quantiles, distinct counts and heavy hitters.

Each summary is built per task and merged, so memory per task is bounded by
the summary size and a location or sensor holding a third of all readings is
no harder than any other:

* quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries);
* distinct sensors use ``approx_count_distinct`` (HyperLogLog++);
* heavy hitters use Misra-Gries counters, kept per partition over Arrow
  batches and merged by summing (Agarwal et al., "Mergeable summaries", 2012):
  with ``k`` counters each estimate undercounts by at most N / (k + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.flagship import temperature_readings
from frostline.session import storage_root

QUANTILES = (0.5, 0.9, 0.99)


def approx_percentiles_by_location(
    readings: DataFrame, sensors: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50, p90 and p99 of finite temperature values per location.

    The rank error of each reported value is at most n / accuracy.
    """
    value = F.col("value")
    kept = temperature_readings(readings, sensors).where(value.isNotNull() & ~F.isnan(value))
    qs = kept.groupBy("location").agg(
        F.percentile_approx(value, list(QUANTILES), accuracy).alias("q")
    )
    return qs.select(
        "location",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_sensors_by_location(
    readings: DataFrame, sensors: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimated number of distinct reporting sensor ids per location (any sensor type)."""
    joined = readings.select("sensor_id").join(sensors.select("sensor_id", "location"), "sensor_id")
    return joined.groupBy("location").agg(
        F.approx_count_distinct("sensor_id", relative_error).cast("long").alias("est_sensors")
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            ids = batch["sensor_id"].dropna()
            seen += len(ids)
            kept = kept.add(ids.value_counts(), fill_value=0)
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > cut] - cut
        out = pd.DataFrame(
            {"sensor_id": kept.index.astype(object), "counter": kept.to_numpy(dtype="int64"), "rows": 0}
        )
        total = pd.DataFrame({"sensor_id": [None], "counter": [0], "rows": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitter_sensors(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Sensor ids sending at least ``share`` of all readings, with estimated counts.

    One pass: each partition keeps 4 / ``share`` Misra-Gries counters (plus one
    Arrow batch of distinct ids); summed over partitions, every estimate lies
    within a quarter of ``share`` of all readings below the exact count. Ids
    are reported from three quarters of ``share`` on, which includes every id
    at ``share`` and excludes every id under three quarters of it.
    """
    counters = math.ceil(4 / share) - 1
    summaries = readings.select("sensor_id").mapInPandas(
        _misra_gries(counters), "sensor_id string, counter long, rows long"
    )
    # The merged summaries (at most counters + 1 rows per input partition) are
    # checkpointed, so the total below reads them instead of repeating the pass.
    storage_root(readings.sparkSession)
    merged = (
        summaries.groupBy("sensor_id")
        .agg(F.sum("counter").alias("est_count"), F.sum("rows").alias("rows"))
        .checkpoint()
    )
    total = merged.select(F.sum("rows")).scalar()
    threshold = total * F.lit(share * 0.75)
    return merged.where(F.col("sensor_id").isNotNull() & (F.col("est_count") >= threshold)).select(
        "sensor_id", F.col("est_count").cast("long").alias("est_count")
    )
