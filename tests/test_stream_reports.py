"""The daily temperature report and excursion alerts, over runs with late and repeated messages."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from brute import is_finite, parse_time
from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from frostline.jobs import streams
from frostline.jobs.workspace import new_workspace
from frostline.operators.codec import decode_messages
from frostline.sources import tables
from frostline.sources import topic as topics
from frostline.streaming import reports

READINGS = "reading_id string, sensor_id string, timestamp string, value double, unit string"


def at(day, minute):
    return f"2024-01-{day:02}T{minute // 60:02}:{minute % 60:02}:00Z"


def time(day, minute):
    return dt.datetime(2024, 1, day, minute // 60, minute % 60)


@pytest.fixture()
def place(spark):
    """A workspace, a way to send readings (day, minute, value), and a registry with one sensor in two places."""
    ws = new_workspace(spark, "reports")
    topic = topics.FolderTopic(path=ws.path("topic"))
    sensors = spark.createDataFrame(
        [("s", "A", "temperature"), ("s", None, "temperature"), ("h", "A", "humidity")],
        "sensor_id string, location string, sensor_type string",
    )

    def send(*points, sensor="s"):
        rows = [(f"r{d}-{m}-{v}", sensor, at(d, m), v, "°C") for d, m, v in points]
        topics.publish(spark.createDataFrame(rows, READINGS), topic)

    return ws, topic, sensors, send


def test_late_messages_join_split_and_withdraw_alerts(spark, place):
    ws, topic, sensors, send = place

    def run():
        found = reports.excursion_alerts(spark, topic, sensors, ws.database, ws.path("checkpoint"))
        return spark_rows(found)

    send((15, 50, 9.0), (15, 60, 9.5))  # ten minutes, over the end of an hour
    assert run() == []
    send((15, 70, 12.0))  # the run goes on after a restart
    assert run() == [("s", time(15, 50), time(15, 70), 12.0)]
    send((15, 110, 9.0), (15, 130, 9.0))
    assert_same_rows(run(), [("s", time(15, 50), time(15, 70), 12.0), ("s", time(15, 110), time(15, 130), 9.0)])
    send((15, 90, 8.5))  # late: joins both
    assert run() == [("s", time(15, 50), time(15, 130), 12.0)]
    send((15, 90, 8.5), (15, 100, 7.0))  # a retry, and a late one that splits
    assert_same_rows(run(), [("s", time(15, 50), time(15, 90), 12.0), ("s", time(15, 110), time(15, 130), 9.0)])
    send((15, 120, 8.0))  # late and not above: withdraws the second
    assert run() == [("s", time(15, 50), time(15, 90), 12.0)]
    send((15, 120, 8.1))  # at one instant the largest value counts
    send((15, 0, 99.0), (15, 30, 99.0), sensor="h")
    assert len(run()) == 2
    assert len(run()) == 2


def temperatures(spark, data):
    """Distinct decoded rows with their time, and the places of temperature sensors."""
    places = defaultdict(list)
    for s in tables.sensors(spark, data).where("sensor_type = 'temperature'").collect():
        places[s.sensor_id].append(s.location)
    rows = {tuple(r) for r in decode_messages(tables.reading_messages(spark, data)).where("value IS NOT NULL").collect()}
    timed = [(r, parse_time(r[2])) for r in rows if r[1] in places and is_finite(r[3])]
    return [(r[1], t, r[3]) for r, t in timed if t], places


def plain_alerts(rows, threshold=8.0, minutes=15, gap=20):
    series = defaultdict(dict)
    for sensor, t, value in rows:
        series[sensor][t] = max(value, series[sensor].get(t, value))
    for sensor, points in series.items():
        run = []
        for t in [*sorted(points), None]:
            if run and (t is None or points[t] <= threshold or t - run[-1] > dt.timedelta(minutes=gap)):
                if run[-1] - run[0] > dt.timedelta(minutes=minutes):
                    yield sensor, run[0], run[-1], max(points[x] for x in run)
                run = []
            if t is not None and points[t] > threshold:
                run.append(t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_plain_versions(spark, scale):
    from conftest import sf_dir

    data = sf_dir(scale)
    rows, places = temperatures(spark, data)
    assert_same_rows(spark_rows(streams.stream_excursion_alerts(spark, data)), list(plain_alerts(rows)))
    groups = defaultdict(list)
    for sensor, t, value in rows:
        if -50 <= value <= 50:
            for location in places[sensor]:
                groups[location, t.date()].append(value)
    expected = []
    for key, values in groups.items():
        mean = math.fsum(math.exp(-10_000 / (v + 273.15)) for v in values) / len(values)
        expected.append((*key, len(values), min(values), max(values), round(10_000 / -math.log(mean) - 273.15, 6)))
    got = [(*r[:5], round(r[5], 6)) for r in spark_rows(streams.nightly_temperature_report(spark, data))]
    assert_same_rows(got, expected)


def test_nightly_report_touches_only_days_with_new_readings(spark, place):
    ws, topic, sensors, send = place

    def run(registry=sensors):
        found = reports.nightly_temperature_report(spark, topic, registry, ws.database, ws.path("checkpoint"))
        return {(r.location, r.day.day): (r.reading_count, r.min_temperature, r.max_temperature) for r in found.collect()}

    def files(day):
        name = ws.table("nightly_temperature_report")
        return {r[0] for r in spark.table(name).where(F.dayofmonth("day") == day).select(F.input_file_name()).collect()}

    send((15, 5, 1.0), (15, 6, 3.0), (16, 5, 4.0), (16, 6, 85.0))
    first = {(place, d): row for place in ("A", None) for d, row in ((15, (2, 1.0, 3.0)), (16, (1, 4.0, 4.0)))}
    assert run() == first
    stored = files(15), files(16)
    assert run() == first and (files(15), files(16)) == stored
    send((16, 5, 4.0), (16, 9, -50.0))  # one row again, and a new one
    assert run() == first | {("A", 16): (2, -50.0, 4.0), (None, 16): (2, -50.0, 4.0)}
    assert files(15) == stored[0] and files(16) != stored[1]
