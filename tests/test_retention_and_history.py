"""Rolling up old readings and starting the readings table from a file, failures included."""

import datetime as dt

import pytest
from helpers import assert_same_rows, spark_rows

from frostline.jobs.workspace import new_workspace
from frostline.operators.flagship import max_temperature_by_location
from frostline.operators.series import with_event_time
from frostline.plans import history, retention
from frostline.plans.batch_tables import merge_files
from frostline.plans.tables import current_table, materialize
from frostline.sources import topic as topics

SENSORS = "sensor_id string, location string, sensor_type string"
READINGS = "reading_id string, sensor_id string, timestamp string, value double, unit string"
CUTOFF = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def readings(spark):
    nan = float("nan")
    values = [1.0, None, nan, 4.0, 5.5, 6.0, 2.0, 3.0]
    rows = [
        (f"r{k}", ("a", "b", None)[k % 3], f"2024-01-0{1 + k % 4}T0{k % 2}:15:00Z", values[k % 8], "°C") for k in range(48)
    ]
    return spark.createDataFrame([*rows, rows[0], ("late", "a", "soon", 9.0, None), ("none", "a", None, 1.0, None)], READINGS)


def summaries_of(readings):
    return spark_rows(retention.hourly_summaries(with_event_time(readings).where("event_time < '2024-01-03'")))


def test_roll_ups_in_parts_equal_one(spark, readings):
    ws = new_workspace(spark, "test-retention")
    sensors = spark.createDataFrame([("a", "A", "temperature"), ("b", "B", "temperature")], SENSORS)
    materialize(readings.where("reading_id < 'r3'"), "fact_readings", ws.database)
    retention.roll_up(spark, ws.database, CUTOFF - dt.timedelta(days=1))
    retention.append_readings(readings.where("reading_id >= 'r3'"), ws.database)
    assert_same_rows(spark_rows(retention.roll_up(spark, ws.database, CUTOFF)), summaries_of(readings))
    rest = with_event_time(readings).where("event_time IS NULL OR event_time >= '2024-01-03'").drop("event_time")
    assert_same_rows(spark_rows(spark.table(ws.table("fact_readings"))), spark_rows(rest))
    best = retention.max_temperature_of_all(spark, ws.database, sensors)
    assert_same_rows(spark_rows(best), spark_rows(max_temperature_by_location(readings, sensors)))


@pytest.mark.parametrize("step", ["createTable", "complete_roll_up"])
def test_a_roll_up_that_breaks_off_loses_and_doubles_nothing(spark, readings, monkeypatch, step):
    ws = new_workspace(spark, "test-broken-retention")
    materialize(readings.where("reading_id < 'r3'"), "fact_readings", ws.database)
    calls = []

    def fail(*args, **kwargs):
        calls.append(args)
        if step == "createTable" or len(calls) == 2:  # the second completion follows the first table's switch
            raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(type(spark.catalog) if step == "createTable" else retention, step, fail)
        with pytest.raises(OSError, match="made-up"):
            retention.roll_up(spark, ws.database, CUTOFF)
    retention.append_readings(readings.where("reading_id >= 'r3'"), ws.database)
    assert_same_rows(spark_rows(retention.roll_up(spark, ws.database, CUTOFF)), summaries_of(readings))
    rest = with_event_time(readings).where("event_time IS NULL OR event_time >= '2024-01-03'").drop("event_time")
    assert_same_rows(spark_rows(current_table(spark, ws.table("fact_readings"))), spark_rows(rest))


def test_history_and_topic_are_stored_once(spark, readings, tmp_path):
    ws = new_workspace(spark, "test-history")
    sensors = str(tmp_path / "sensors")
    spark.createDataFrame([("a", "A", "temperature")], SENSORS).write.parquet(sensors)
    past, sent = readings.where("reading_id < 'r3'"), readings.where("reading_id >= 'r2'")
    topic = topics.FolderTopic(path=ws.path("topic"))
    for _ in range(2):  # a repeated load adds nothing
        stored = history.run_with_history(spark, sensors, ws.database, ws.root, history=past)
        assert_same_rows(spark_rows(stored), spark_rows(past.distinct()))
    corrected = spark.createDataFrame([("r1", "a", None, float("nan"), None), (None,) * 5], READINGS)
    topics.publish(sent, topic)
    history.run_with_history(spark, sensors, ws.database, ws.root, topic=topic)
    merge_files(spark, "fact_readings", ws.database)
    topics.publish(sent.unionByName(corrected), topic)
    for _ in range(2):
        stored = history.run_with_history(spark, sensors, ws.database, ws.root, history=past, topic=topic)
        assert_same_rows(spark_rows(stored), spark_rows(readings.unionByName(corrected.limit(1)).distinct()))
    (best,) = spark.table(ws.table("fact_warehouse_temperature")).collect()
    assert best.location == "A" and best.max_temperature != best.max_temperature
