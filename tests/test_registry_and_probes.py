"""Placement history, readings placed in time, excursion minutes, probe drift and registry clean-up."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from brute import is_finite, parse_time, table
from helpers import assert_matches_sql, assert_same_rows, spark_rows

from frostline.jobs import registry as jobs
from frostline.operators import placements, probes, registry

EXPORTS = "sensor_id string, location string, sensor_type string, loaded_at timestamp"
READINGS = "reading_id string, sensor_id string, timestamp string, value double, unit string"
SENSORS = "sensor_id string, location string, sensor_type string"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    from conftest import sf_dir

    return sf_dir(request.param)


def day(number, hour=0):
    return dt.datetime(2024, 1, number, hour)


@pytest.fixture(scope="module")
def exports(spark):
    """Four made-up exports: a moves and returns, b misses one, c has two places at once, d has none."""
    held = {
        1: [("a", "A"), ("b", "B"), ("b", "B"), ("d", None)],
        2: [("a", "C"), ("c", "A"), ("c", "B"), ("d", None)],
        3: [("a", "A"), ("b", "B"), ("c", "B"), ("d", None)],
        4: [("a", "A"), ("b", "B")],
    }
    rows = [(s, place, "temperature", day(d)) for d, listed in held.items() for s, place in listed]
    return spark.createDataFrame(rows, EXPORTS)


def test_placement_history_of_moves_gaps_and_two_places(spark, exports):
    assert_same_rows(
        spark_rows(placements.sensor_placement_history(exports)),
        [
            ("a", "A", day(1), day(2)),
            ("a", "C", day(2), day(3)),
            ("a", "A", day(3), None),
            ("b", "B", day(1), day(2)),
            ("b", "B", day(3), None),
            ("c", "A", day(2), day(3)),
            ("c", "B", day(2), day(4)),
            ("d", None, day(1), day(4)),
        ],
    )
    assert placements.sensor_placement_history(exports.limit(0)).collect() == []


def test_readings_take_the_place_in_force(spark, exports):
    times = [("a", 1), ("a", 2), ("a", 9), ("b", 2), ("c", 2), ("d", 3), ("d", 4), ("A", 1), (None, 1)]
    rows = [(f"r{k}", s, f"2024-01-{d:02}T00:00:00Z", 1.0, "°C") for k, (s, d) in enumerate(times)]
    rows += [("early", "a", "2023-12-31T23:59:59Z", 1.0, None), ("never", "a", "soon", 1.0, None), rows[0]]
    got = placements.readings_placed_in_time(spark.createDataFrame(rows, READINGS), exports)
    placed = [(r.reading_id, r.location, r.placed) for r in got.collect()]
    assert_same_rows(
        placed,
        [("r0", "A", True), ("r0", "A", True), ("r1", "C", True), ("r2", "A", True), ("r3", None, False)]
        + [("r4", "A", True), ("r4", "B", True), ("r5", None, True), ("r6", None, False), ("r7", None, False)]
        + [("r8", None, False), ("early", None, False), ("never", None, False)],
    )


def test_placements_match_plain_rules(spark, data):
    assert_matches_sql(jobs.sensor_placement_history(spark, data), data, placements.SENSOR_PLACEMENT_HISTORY_SQL)
    held = defaultdict(lambda: defaultdict(set))
    for row in table(data, "registry_batches"):
        held[row["loaded_at"].replace(tzinfo=None)][row["sensor_id"]].add(row["location"])
    loads, expected = sorted(held), []
    for r in table(data, "readings"):
        time = parse_time(r["timestamp"])
        in_force = max((x for x in loads if time and x <= time), default=None)
        places = held[in_force].get(r["sensor_id"], ()) if in_force and r["sensor_id"] is not None else ()
        for place, placed in [(p, True) for p in places] or [(None, False)]:
            expected.append((r["reading_id"], r["sensor_id"], time, r["value"], place, placed))
    assert_same_rows(spark_rows(jobs.readings_placed_in_time(spark, data)), expected)


def temperatures(data):
    """Finite timed rows of temperature sensors, and the places of those sensors."""
    places = defaultdict(set)
    for s in table(data, "sensors"):
        if s["sensor_type"] == "temperature":
            places[s["sensor_id"]].add(s["location"])
    rows = []
    for r in table(data, "readings"):
        time = parse_time(r["timestamp"])
        if time and r["sensor_id"] in places and is_finite(r["value"]) and abs(r["value"]) != float("inf"):
            rows.append((r["reading_id"], r["sensor_id"], r["timestamp"], r["value"], r["unit"], time))
    return rows, places


def plain_minutes(series, threshold=8.0, gap=20):
    """Minutes per day by cutting each line at midnight and at the threshold."""
    result = defaultdict(lambda: [0.0, 0.0])
    times = sorted(series)
    for a, b in zip(times, times[1:]):
        if b - a > dt.timedelta(minutes=gap):
            continue
        cuts = {a, b}
        midnight = dt.datetime.combine(b.date(), dt.time())
        if a < midnight < b:
            cuts.add(midnight)
        for x, y in zip(sorted(cuts), sorted(cuts)[1:]):
            value = [series[a] + (series[b] - series[a]) * ((t - a) / (b - a)) for t in (x, y)]
            minutes = (y - x).total_seconds() / 60
            low, high = min(value), max(value)
            above = 0 if high <= threshold else 1 if low >= threshold else (high - threshold) / (high - low)
            result[x.date()][0] += minutes
            result[x.date()][1] += minutes * above
    return result


def test_excursion_minutes_match_a_plain_version(spark, data):
    series = defaultdict(dict)
    for _, sensor, _, value, _, time in temperatures(data)[0]:
        series[sensor][time] = max(value, series[sensor].get(time, value))
    expected = [(s, d, *minutes) for s, points in series.items() for d, minutes in plain_minutes(points).items()]
    rounded = [(s, d, round(o, 5), round(a, 5)) for s, d, o, a in spark_rows(jobs.sensor_excursion_minutes(spark, data))]
    assert_same_rows(rounded, [(s, d, round(o, 5), round(a, 5)) for s, d, o, a in expected])


def test_excursion_minutes_cross_threshold_midnight_and_silence(spark):
    points = [("23:40:00", 15, 6.0), ("23:50:00", 15, 10.0), ("00:10:00", 16, 6.0), ("00:31:00", 16, 20.0)]
    rows = [(f"r{k}", "s", f"2024-01-{d}T{t}Z", v, None) for k, (t, d, v) in enumerate(points)]
    rows.append(("lower", "s", "2024-01-15T23:50:00Z", -3.0, None))
    sensors = spark.createDataFrame([("s", "A", "temperature"), ("s", "B", "temperature")], SENSORS)
    got = probes.sensor_excursion_minutes(spark.createDataFrame(rows, READINGS), sensors)
    assert_same_rows(spark_rows(got), [("s", dt.date(2024, 1, 15), 20.0, 15.0), ("s", dt.date(2024, 1, 16), 10.0, 0.0)])


def test_probe_drift_matches_plain_medians(spark, data):
    rows, places = temperatures(data)
    values = defaultdict(list)
    for _, sensor, _, value, _, time in set(rows):
        values[sensor, time.replace(minute=time.minute // 10 * 10, second=0, microsecond=0)].append(value)
    slots = defaultdict(dict)
    for (sensor, slot), own in values.items():
        for place in places[sensor]:
            slots[place, slot][sensor] = statistics.median(own)
    offsets = defaultdict(list)
    for (place, _), own in slots.items():
        if len(own) >= 3:
            level = statistics.median(own.values())
            for sensor, value in own.items():
                offsets[place, sensor].append(value - level)
    expected = [(*key, len(own), round(statistics.median(own), 6)) for key, own in offsets.items()]
    got = [(*r[:3], round(r[3], 6)) for r in spark_rows(jobs.probe_drift_report(spark, data))]
    assert_same_rows(got, expected)


def test_registry_cleanup_matches_sql_and_is_stable(spark, data):
    clean = jobs.registry_cleanup(spark, data)
    assert_matches_sql(clean, data, registry.REGISTRY_CLEANUP_SQL)
    again, unreadable = registry.split_registry(clean)
    assert_same_rows(spark_rows(again), spark_rows(clean))
    assert unreadable.count() == 0


def test_registry_cleanup_reads_spaces_dashes_and_case(spark):
    rows = [
        ("a", "　Warehouse‐b ", "TEMPERATURE\t"),
        ("a", "warehouse—B", "temperature"),
        ("b", "warehouse-BB", "temperature"),
        ("b", "ware house-B", "humidity"),
        ("b", "warehouse-B\n", "humidity "),
        ("b", None, "humidity"),
        ("b", None, "humidity"),
        ("c", "warehouse-K", "humidity"),  # the Kelvin sign is no letter K
        (None, "warehouse-A", "humidity"),
    ]
    clean, unreadable = registry.split_registry(spark.createDataFrame(rows, SENSORS))
    assert_same_rows(
        spark_rows(clean),
        [("a", "warehouse-B", "temperature"), ("b", "warehouse-B", "humidity"), (None, "warehouse-A", "humidity")],
    )
    assert_same_rows(spark_rows(unreadable), [rows[k] for k in (2, 3, 5, 6, 7)])
