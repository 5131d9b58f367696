"""Cases that once lost rows or tables: odd clocks, sparse locations, equal values, broken runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from frostline.functions.payload import decoded_columns
from frostline.functions.timeparse import is_canonical_time, parse_event_time
from frostline.jobs.workspace import new_workspace
from frostline.operators import models, series, sketches
from frostline.plans import tables as stored
from frostline.schema import MESSAGE_SCHEMA
from frostline.sources import topic as topics
from frostline.streaming import jobs

READINGS = "reading_id string, sensor_id string, timestamp string, value double, unit string"
SENSORS = "sensor_id string, location string, sensor_type string"


def readings(spark, *rows):
    return spark.createDataFrame([(f"r{k}", *row, "°C") for k, row in enumerate(rows)], READINGS)


def test_a_sparse_location_is_forecast_for_all_hours(spark):
    sensors = spark.createDataFrame([("a", "full", "temperature"), ("b", "sparse", "temperature")], SENSORS)
    rows = [("a", f"2024-01-20T{h:02d}:00:00Z", float(h)) for h in range(24)] + [("b", "2024-01-18T05:00:00Z", 3.0)]
    got = models.forecast_hourly_max(readings(spark, *rows), sensors).collect()
    assert sorted(r.location for r in got) == ["full"] * 24 + ["sparse"] * 24
    assert {r.forecast_hour.date() for r in got} == {dt.date(2024, 1, 22)}
    assert {r.forecast_max for r in got if r.location == "sparse"} == {3.0}


def test_small_shares_find_their_heavy_hitters(spark):
    ids = [("hot",)] * 20 + [(f"s{k}",) for k in range(9980)]
    got = sketches.heavy_hitter_sensors(spark.createDataFrame(ids, "sensor_id string").repartition(3), share=0.001)
    assert "hot" in {r.sensor_id for r in got.collect()}


def test_a_huge_value_does_not_spoil_later_means(spark):
    rows = [("a", "2024-01-15T00:00:00.100000Z", 1e17), ("a", "2024-01-15T01:00:00.200000Z", 1.0)]
    rows.append(("a", "2024-01-15T01:00:00.300000Z", 3.0))
    got = {r.reading_id: r.rolling_mean for r in series.rolling_mean_per_sensor(readings(spark, *rows)).collect()}
    assert got["r2"] == 2.0


def test_exactly_one_object_decodes(spark):
    good = '{"reading_id":"a","sensor_id":"s","timestamp":"t","value":1.0,"unit":"u"}'
    texts = [good, f" {good}\n", good[:-1] + ',"more":{"x":1}}', good + " junk }", good + good, good + "}", good + "," + good]
    rows = spark.createDataFrame([(bytearray(t.encode()), k) for k, t in enumerate(texts)], "value binary, k int")
    got = {r.k: r.reading_id for r in rows.select("k", *decoded_columns(F.col("value"))).collect()}
    assert [got[k] for k in range(7)] == ["a", "a", "a", None, None, None, None]


def test_a_line_end_is_no_part_of_a_time(spark):
    rows = spark.createDataFrame([("2024-01-15T00:00:00Z",), ("2024-01-15T00:00:00Z\n",)], "t string")
    got = rows.select(parse_event_time(F.col("t")).isNotNull(), is_canonical_time(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def message(offset, hour, day="2024-01-15"):
    time = f"{day}T{hour:02d}:10:00Z"
    text = f'{{"reading_id":"{offset}","sensor_id":"a","timestamp":"{time}","value":{offset}.0,"unit":"°C"}}'
    return (None, bytearray(text.encode()), "readings", 0, offset, dt.datetime(2024, 1, 15, hour, 11), 0)


def test_a_reading_from_the_future_closes_no_windows(spark):
    ws = new_workspace(spark, "future")
    topic = topics.FolderTopic(path=ws.path("topic"), files_per_batch=1)
    sensors = spark.createDataFrame([("a", "x", "temperature")], SENSORS)
    for row in (message(1, 1), message(2, 1, "2038-01-19"), message(3, 2), message(4, 3), message(5, 9)):
        topics.append_messages(spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1), topic)
    got = jobs.windowed_max_with_watermark(spark, topic, sensors, ws.database, ws.root).collect()
    assert {(r.window_start.hour, r.max_temperature) for r in got} >= {(1, 1.0), (2, 3.0), (3, 4.0)}
    ahead = spark.table(ws.table("hourly_max_temperature_final_ahead"))
    assert [r.reading_id for r in ahead.collect()] == ["2"]


def test_a_failed_rebuild_keeps_the_table_and_running_reads(spark):
    ws = new_workspace(spark, "versions")
    stored.materialize(spark.range(3), "t", ws.database, "numbers")
    before = spark.table(ws.table("t"))
    broken = spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        stored.materialize(broken, "t", ws.database)
    assert spark.table(ws.table("t")).count() == 3
    stored.materialize(spark.range(5), "t", ws.database)
    assert before.count() in (3, 5) and spark.table(ws.table("t")).count() == 5
    assert stored.table_comment(spark, ws.table("t")) == "numbers"
