import datetime as dt
import math

import pytest
from brute import group, is_finite, parse_time, spark_max, table
from helpers import assert_matches_sql, assert_same_rows, spark_rows

from frostline.jobs import analytics
from frostline.operators import flagship, profiles, series
from frostline.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_flagship_matches_sql(spark, scale):
    from conftest import sf_dir

    d = sf_dir(scale)
    df = analytics.max_temperature_by_location(spark, d)
    assert df.columns == ["location", "max_temperature"]
    assert_matches_sql(df, d, flagship.MAX_TEMPERATURE_BY_LOCATION_SQL)


def test_flagship_sql_form_agrees(spark, sf001):
    via_sql = flagship.max_temperature_by_location_sql(
        spark, tables.readings(spark, sf001), tables.sensors(spark, sf001)
    )
    assert_same_rows(
        spark_rows(via_sql), spark_rows(analytics.max_temperature_by_location(spark, sf001))
    )


def test_flagship_edge_cases(spark):
    nan = float("nan")
    sensors = spark.createDataFrame(
        [
            ("s1", "A", "temperature"), ("s2", "A", "humidity"), ("s3", "B", "temperature"),
            ("s3", "C", "temperature"), ("s4", "D", "humidity"), ("s5", "E", "temperature"),
            ("s6", None, "temperature"), ("s7", "F", "Temperature"), ("s8", "G", "temperature"),
            ("s9", "I", "temperature"), (None, "H", "temperature"),
        ],
        "sensor_id string, location string, sensor_type string",
    )
    readings = spark.createDataFrame(
        [
            ("r1", "s1", -1.5), ("r2", "s1", -4.0), ("r3", "s1", None), ("r4", "s2", 65.0),
            ("r5", "s3", 7.25), ("r6", "s4", 40.0), ("r7", "s5", None), ("r8", "s6", 2.0),
            ("r9", "s7", 9.0), ("r10", "s9", 1.0), ("r11", "s9", nan), ("r12", None, 98.0),
            ("r13", "sX", 99.0),
        ],
        "reading_id string, sensor_id string, value double",
    )
    got = spark_rows(flagship.max_temperature_by_location(readings, sensors))
    assert_same_rows(
        got,
        [("A", -1.5), ("B", 7.25), ("C", 7.25), ("E", None), (None, 2.0), ("I", nan)],
    )
    joined = flagship.temperature_readings(readings, sensors)
    assert joined.count() == 9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stats_and_counts_match_sql(spark, scale):
    from conftest import sf_dir

    d = sf_dir(scale)
    assert_matches_sql(
        analytics.reading_stats_by_location_type(spark, d), d, profiles.READING_STATS_BY_LOCATION_TYPE_SQL
    )
    assert_matches_sql(analytics.location_sensor_counts(spark, d), d, profiles.LOCATION_SENSOR_COUNTS_SQL)
    assert_matches_sql(
        analytics.range_violations_by_location(spark, d), d, profiles.RANGE_VIOLATIONS_BY_LOCATION_SQL
    )
    assert_matches_sql(
        analytics.top_sensors_by_reading_count(spark, d), d, profiles.TOP_SENSORS_BY_READING_COUNT_SQL
    )
    assert_matches_sql(
        analytics.max_temperature_with_sensor(spark, d), d, profiles.MAX_TEMPERATURE_WITH_SENSOR_SQL
    )


def test_top_sensors_ties_and_short_list(spark):
    readings = spark.createDataFrame(
        [("a", "s2"), ("b", "s1"), ("c", "s1"), ("d", "s2"), ("e", None), ("f", "s3")],
        "reading_id string, sensor_id string",
    )
    got = spark_rows(profiles.top_sensors_by_reading_count(readings, k=10))
    assert got == [(1, "s1", 2), (2, "s2", 2), (3, "s3", 1)]


EDGE_TIMES = [
    "2024-01-15T00:00:00Z", "2024-01-15T00:00:00.5Z", "2024-01-15T00:00:00.123456Z",
    "2024-01-15T00:00:00.1234567Z", "2024-01-15 00:10:00", "2024-01-15T01:00:00+01:00",
    "2024-01-14T23:30:00-00:45", "2024-02-30T00:00:00Z", "2024-01-15T24:00:00Z",
    "2024-01-15T00:00:60Z", " 2024-01-15T00:00:00Z", "2024-01-15T00:00:00Z ", "not-a-time", "",
    None, "1970-01-01T00:00:00Z", "2038-01-19T03:14:08Z", "2024-01-15T00:00:00",
    "2024-01-15 00:10:00Z", "2024-01-15T00:00:00.Z", "2024-1-15T00:00:00Z", "２０２４-01-15T00:00:00Z",
    "0000-01-01T00:00:00Z", "2023-02-29T00:00:00Z", "2000-02-29T12:00:00Z", "1900-02-29T00:00:00Z",
    "2024-04-31T00:00:00Z", "2024-12-31T23:59:59+23:59", "9999-12-31T23:59:59.999999Z",
]


def test_time_parse_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t in EDGE_TIMES], "timestamp string")
    got = dict(
        (r.timestamp, r.event_time)
        for r in series.with_event_time(df.withColumn("reading_id", df.timestamp)).collect()
    )
    for text in EDGE_TIMES:
        assert got[text] == parse_time(text), text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_time_parse_matches_brute_force(spark, scale):
    from conftest import sf_dir

    d = sf_dir(scale)
    got = [(r.timestamp, r.event_time) for r in analytics.timestamp_normalize(spark, d).collect()]
    assert len(got) == len(table(d, "readings"))
    for text, parsed in got:
        assert parsed == parse_time(text), text


def _timed_rows(d):
    out = []
    for r in table(d, "readings"):
        t = parse_time(r["timestamp"])
        if r["sensor_id"] is not None and t is not None:
            out.append({**r, "event_time": t})
    return out


def test_hourly_max_matches_brute_force(spark, sf001):
    sensors = table(sf001, "sensors")
    temp = [s for s in sensors if s["sensor_type"] == "temperature"]
    by_id = group(temp, lambda s: s["sensor_id"])
    groups = {}
    for r in _timed_rows(sf001):
        hour = r["event_time"].replace(minute=0, second=0, microsecond=0)
        for s in by_id.get(r["sensor_id"], []):
            groups.setdefault((s["location"], hour), []).append(r["value"])
    expected = [(k[0], k[1], spark_max(v)) for k, v in groups.items()]
    assert_same_rows(spark_rows(analytics.hourly_max_temperature_by_location(spark, sf001)), expected)


def _sort_key_desc(r):
    v = r["value"]
    value_key = (0, 0.0) if v is None else ((2, 0.0) if math.isnan(v) else (1, v))
    unit_key = (0, "") if r["unit"] is None else (1, r["unit"])
    return (r["event_time"], r["reading_id"], value_key, unit_key)


def test_latest_reading_matches_brute_force(spark, odd_dir):
    expected = []
    for sid, rows in group(_timed_rows(odd_dir), lambda r: r["sensor_id"]).items():
        best = max(rows, key=_sort_key_desc)
        expected.append((sid, best["event_time"], best["reading_id"], best["value"], best["unit"]))
    got = spark_rows(analytics.latest_reading_per_sensor(spark, odd_dir))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_mean_matches_brute_force(spark, scale):
    from conftest import sf_dir

    d = sf_dir(scale)
    hour = dt.timedelta(hours=1)
    expected = []
    for sid, rows in group(_timed_rows(d), lambda r: r["sensor_id"]).items():
        finite = sorted((r["event_time"], r["value"]) for r in rows if is_finite(r["value"]))
        for r in rows:
            t = r["event_time"]
            vals = [v for (e, v) in finite if t - hour < e <= t]
            mean = sum(vals) / len(vals) if vals else None
            expected.append((r["reading_id"], sid, t, r["value"], len(vals), mean))
    got = spark_rows(series.rolling_mean_per_sensor(tables.readings(spark, d)))
    assert_same_rows(got, expected, digits=7)


def test_rolling_mean_partial_seconds(spark):
    rows = [
        ("a", "s", "2024-01-15T00:00:00.250000Z", 1.0),
        ("b", "s", "2024-01-15T00:00:00.750000Z", 2.0),
        ("c", "s", "2024-01-15T01:00:00.250000Z", 4.0),
        ("d", "s", "2024-01-15T01:00:00.250000Z", float("nan")),
        ("e", "s", "2024-01-15T01:00:00.500000Z", 8.0),
        ("f", "s", "2024-01-15T00:30:00Z", None),
    ]
    df = spark.createDataFrame(rows, "reading_id string, sensor_id string, timestamp string, value double")
    got = {r.reading_id: (r.rolling_count, r.rolling_mean) for r in series.rolling_mean_per_sensor(df).collect()}
    assert got["a"] == (1, 1.0)
    assert got["c"] == (2, 3.0)  # b at 00:00:00.75 is inside (00:00:00.25, 01:00:00.25]
    assert got["d"] == (2, 3.0)
    assert got["e"] == (3, 14.0 / 3)  # b at 00:00:00.75 is still after 00:00:00.5
    assert got["f"] == (2, 1.5)


def _excursions_brute(readings, sensors, threshold=8.0):
    ids = {s["sensor_id"] for s in sensors if s["sensor_type"] == "temperature"}
    out = []
    for r in readings:
        r["event_time"] = parse_time(r["timestamp"])
    rows = [r for r in readings if r["sensor_id"] in ids and r["event_time"] is not None and is_finite(r["value"])]
    for sid, rs in group(rows, lambda r: r["sensor_id"]).items():
        rs.sort(key=lambda r: (r["event_time"], r["reading_id"], r["value"]))
        run = []
        for r in rs + [None]:
            if r is not None and r["value"] > threshold:
                run.append(r)
                continue
            if run:
                out.append((sid, run[0]["event_time"], run[-1]["event_time"], len(run), max(x["value"] for x in run)))
                run = []
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_excursions_match_brute_force(spark, scale):
    from conftest import sf_dir

    d = sf_dir(scale)
    expected = _excursions_brute(table(d, "readings"), table(d, "sensors"))
    got = spark_rows(series.temperature_excursions(tables.readings(spark, d), tables.sensors(spark, d)))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gaps_match_brute_force(spark, scale):
    from conftest import sf_dir

    d = sf_dir(scale)
    expected = []
    for sid, rows in group(_timed_rows(d), lambda r: r["sensor_id"]).items():
        times = sorted({r["event_time"] for r in rows})
        for a, b in zip(times, times[1:]):
            if b - a > dt.timedelta(minutes=20):
                expected.append((sid, a, b, int((b - a).total_seconds() // 1)))
    got = spark_rows(series.reporting_gaps(tables.readings(spark, d)))
    assert_same_rows(got, expected)


def test_completeness_matches_brute_force(spark, odd_dir):
    d = odd_dir
    days = [dt.date(2024, 1, 15) + dt.timedelta(days=i) for i in range(7)]
    slots = group(_timed_rows(d), lambda r: (r["sensor_id"], r["event_time"].date()))
    expected = []
    for sid in {s["sensor_id"] for s in table(d, "sensors")}:
        for day in days:
            n = len({(r["event_time"].hour, r["event_time"].minute // 10) for r in slots.get((sid, day), [])})
            expected.append((sid, day, n, n / 144))
    got = spark_rows(series.reporting_completeness(tables.readings(spark, d), tables.sensors(spark, d)))
    assert_same_rows(got, expected)


def _hot_sensor_rows():
    """Made-up readings: one hot sensor with bursts inside single seconds and across hour edges."""
    rows, base = [], dt.datetime(2024, 1, 15, 0, 59, 59)
    for i in range(120):
        t = base + dt.timedelta(microseconds=i * 8_000)  # 120 readings within about one second
        rows.append((f"h{i:03d}", "hot", t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), 7.0 + (i % 5), "°C"))
    for i in range(40):
        t = base + dt.timedelta(minutes=30 * i, seconds=i)
        value = None if i % 11 == 0 else (float("nan") if i % 13 == 0 else 6.0 + (i % 4))
        rows.append((f"m{i:03d}", "hot", t.strftime("%Y-%m-%dT%H:%M:%SZ"), value, "°C"))
        rows.append((f"c{i:03d}", "cold", t.strftime("%Y-%m-%dT%H:%M:%SZ"), 9.5, "°C"))
    rows.append(("dup", "hot", "2024-01-15T03:00:00Z", 9.0, "°C"))
    rows.append(("dup", "hot", "2024-01-15T03:00:00Z", 9.0, "°C"))
    return rows


def test_series_under_skew_match_brute_force(spark):
    rows = _hot_sensor_rows()
    readings = spark.createDataFrame(rows, "reading_id string, sensor_id string, timestamp string, value double, unit string")
    sensors = spark.createDataFrame([("hot", "A", "temperature"), ("cold", "B", "temperature")], "sensor_id string, location string, sensor_type string")
    dicts = [dict(zip(["reading_id", "sensor_id", "timestamp", "value", "unit"], r)) for r in rows]
    for d in dicts:
        d["event_time"] = parse_time(d["timestamp"])
    hour = dt.timedelta(hours=1)
    expected_rolling = []
    for sid, rs in group(dicts, lambda r: r["sensor_id"]).items():
        finite = [(r["event_time"], r["value"]) for r in rs if is_finite(r["value"])]
        for r in rs:
            vals = [v for (e, v) in finite if r["event_time"] - hour < e <= r["event_time"]]
            expected_rolling.append((r["reading_id"], sid, r["event_time"], r["value"], len(vals), sum(vals) / len(vals) if vals else None))
    assert_same_rows(spark_rows(series.rolling_mean_per_sensor(readings)), expected_rolling, digits=7)
    sensor_rows = [{"sensor_id": "hot", "sensor_type": "temperature"}, {"sensor_id": "cold", "sensor_type": "temperature"}]
    assert_same_rows(
        spark_rows(series.temperature_excursions(readings, sensors)),
        _excursions_brute([dict(d) for d in dicts], sensor_rows),
    )
    expected_gaps = []
    for sid, rs in group(dicts, lambda r: r["sensor_id"]).items():
        times = sorted({r["event_time"] for r in rs})
        for a, b in zip(times, times[1:]):
            if b - a > dt.timedelta(minutes=20):
                expected_gaps.append((sid, a, b, int((b - a).total_seconds() // 1)))
    assert_same_rows(spark_rows(series.reporting_gaps(readings)), expected_gaps)
