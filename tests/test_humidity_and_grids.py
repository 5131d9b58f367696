"""Humidity statistics, condensation, regular series and the fields of payloads, against plain versions."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from brute import is_finite, parse_time, table
from helpers import assert_matches_sql, assert_same_rows, spark_rows

from frostline.jobs import analytics
from frostline.operators import humidity, series
from frostline.operators.quality import payload_field_report
from frostline.schema import READING_COLUMNS

READINGS = "reading_id string, sensor_id string, timestamp string, value double, unit string"
SENSORS = "sensor_id string, location string, sensor_type string"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    from conftest import sf_dir

    return sf_dir(request.param)


def test_humidity_stats_match_sql(spark, data):
    assert_matches_sql(analytics.location_humidity_stats(spark, data), data, humidity.LOCATION_HUMIDITY_STATS_SQL)


def test_humidity_stats_of_odd_values(spark):
    sensors = spark.createDataFrame([("a", "A", "humidity"), ("a", "A", "humidity"), ("b", None, "humidity")], SENSORS)
    rows = [("1", "a", "x", v, None) for v in (1.0, 3.0, None, float("nan"))] + [("2", "b", "x", None, None)]
    got = humidity.location_humidity_stats(spark.createDataFrame(rows, READINGS), sensors).collect()
    nan = float("nan")
    assert_same_rows(got, [("A", 8, 6, 1.0, nan, 3.0, nan), (None, 1, 0, None, None, None, None)])


def plain_condensation(readings, sensors):
    kinds = defaultdict(set)
    for s in sensors:
        kinds[s["sensor_id"]].add((s["location"], s["sensor_type"]))
    hours = defaultdict(lambda: ([], []))
    for _, sensor, text, value, _ in {tuple(r[c] for c in READING_COLUMNS) for r in readings}:
        time = parse_time(text)
        if time is None or sensor is None or not is_finite(value):
            continue
        for place, kind in kinds.get(sensor, ()):
            hour = hours[place, time.replace(minute=0, second=0, microsecond=0)]
            if kind == "temperature" and -50 <= value <= 50:
                hour[0].append(value)
            if kind == "humidity" and 0 < value <= 100:
                hour[1].append(value)
    for (place, hour), (warm, humid) in hours.items():
        if warm and humid:
            t, h = math.fsum(warm) / len(warm), math.fsum(humid) / len(humid)
            g = math.log(h / 100) + 17.62 * t / (243.12 + t)
            dew = 243.12 * g / (17.62 - g)
            yield place, hour, t, min(warm), h, dew, min(warm) <= dew


def test_condensation_matches_the_formula(spark, data):
    got = spark_rows(analytics.condensation_risk_report(spark, data))
    want = {r[:2]: r[2:] for r in plain_condensation(table(data, "readings"), table(data, "sensors"))}
    assert want and len(got) == len(want)
    for place, hour, *values in got:
        assert values == pytest.approx(want[place, hour], abs=1e-6)


def plain_grid(readings, step, gap, first, last):
    of_sensor = defaultdict(dict)
    for r in readings:
        time = parse_time(r["timestamp"])
        if time and r["sensor_id"] is not None and is_finite(r["value"]) and abs(r["value"]) != math.inf:
            known = of_sensor[r["sensor_id"]]
            known[time] = max(known.get(time, -math.inf), r["value"])
    count = (last - first) // step
    for sensor, known in of_sensor.items():
        times = sorted(known)
        at = 0
        for tick in (first + k * step for k in range(count)):
            while at < len(times) and times[at] < tick:
                at += 1
            if at < len(times) and times[at] == tick:
                yield sensor, tick, known[tick], True
            elif 0 < at < len(times) and times[at] - times[at - 1] <= gap:
                a, b = times[at - 1], times[at]
                yield sensor, tick, known[a] + (known[b] - known[a]) * ((tick - a) / (b - a)), False


def test_regular_series_match_a_plain_walk(spark, data):
    minute = dt.timedelta(minutes=1)
    want = plain_grid(table(data, "readings"), 10 * minute, 20 * minute, dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 22))
    assert_same_rows(spark_rows(analytics.regular_sensor_series(spark, data)), list(want), digits=7)


def test_regular_series_with_other_steps_and_long_gaps(spark):
    times = ["2024-01-14T23:00:00Z", "2024-01-15T01:30:00Z", "2024-01-15T01:30:00Z", "2024-01-15 07:00:00", "2024-01-16T01:00:00Z"]
    rows = [(str(k), "a", t, float(v), None) for k, (t, v) in enumerate(zip(times, (0, 10, 4, 21, 0)))]
    hour, day = 3_600_000_000, dt.date(2024, 1, 15)
    readings = spark.createDataFrame(rows, READINGS)
    got = spark_rows(series.regular_sensor_series(readings, hour, 6 * hour, day, day))
    ticks = [(0, 4.0), (1, 8.0), (2, 11.0), (3, 13.0), (4, 15.0), (5, 17.0), (6, 19.0), (7, 21.0)]
    assert_same_rows(got, [("a", dt.datetime(2024, 1, 15, h), v, h == 7) for h, v in ticks])
    with pytest.raises(ValueError, match="divide a day"):
        series.regular_sensor_series(readings, 7 * hour)


def kind_of(value):
    if value is None or isinstance(value, (bool, str)):
        return {type(None): "null", bool: "boolean", str: "string"}[type(value)]
    return {dict: "object", list: "array"}.get(type(value), "number")


class Pairs(dict):
    """An object that remembers repeated names."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


def plain_fields(messages, skipped):
    seen = defaultdict(list)
    for m in messages:
        if (m["partition"], m["offset"]) not in skipped:
            pairs = json.loads(bytes(m["value"]), object_pairs_hook=Pairs).pairs
            for key in {(name, "object" if isinstance(v, Pairs) else kind_of(v)) for name, v in pairs}:
                seen[key].append(m["timestamp"].replace(tzinfo=None))
    known = ("reading_id", "sensor_id", "timestamp", "value", "unit")
    return [(name, kind, len(t), min(t), max(t), name in known) for (name, kind), t in seen.items()]


def test_payload_fields_of_odd_payloads(spark):
    # made-up payloads
    texts = [
        r'{"a": 1, "a": "1", "a": 2, "s": "s", "": null, "°\"x\\": true, " A": {"q": [1, "}"], "q": "\\"}}',
        r'{"a": NaN, "n": "null", "t": "true", "o": "{", "l": ["\"", {"a": "b"}], "line\nbreak:x": 1.5e3}',
        '{"long": "' + '\\\\"x' [:2] * 40000 + '"}',
        "{}",
        "[1]",
    ]
    time = dt.datetime(2024, 1, 15)
    rows = [(0, k, t.encode(), time + dt.timedelta(hours=k)) for k, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    dicts = [dict(zip(("partition", "offset", "value", "timestamp"), r)) for r in rows]
    assert_same_rows(spark_rows(payload_field_report(messages)), plain_fields(dicts, {(0, 4)}))
