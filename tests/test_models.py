import datetime as dt
import statistics

from brute import group, is_finite, table
from pyspark.sql import functions as F

from frostline.jobs import analytics
from frostline.jobs import models as jobs
from frostline.operators import models
from frostline.sources import tables


def test_type_classifier_accuracy_on_held_out_sensors(spark, sf001):
    predictions, metrics = models.classify_sensor_types(tables.readings(spark, sf001), tables.sensors(spark, sf001))
    accuracy = {r.split: r.accuracy for r in metrics.collect()}
    assert accuracy["held_out"] >= 0.95 and accuracy["training"] >= 0.95
    counts = {}
    for r in table(sf001, "readings"):
        if r["sensor_id"] is not None and is_finite(r["value"]):
            counts[r["sensor_id"]] = counts.get(r["sensor_id"], 0) + 1
    registered = {s["sensor_id"] for s in table(sf001, "sensors")}
    expected_ids = {sid for sid in registered if counts.get(sid, 0) >= 5}
    rows = predictions.collect()
    assert {r.sensor_id for r in rows} == expected_ids and len(rows) == len(expected_ids)
    assert {r.predicted_type for r in rows} <= {"temperature", "humidity"}


def test_type_classifier_job_stores_model(spark, odd_dir):
    got = jobs.sensor_type_classifier(spark, odd_dir)
    assert got.columns == ["sensor_id", "predicted_type", "label"]
    labelled = got.where(F.col("label").isNotNull())
    agree = labelled.where(F.col("label") == F.col("predicted_type")).count()
    assert agree >= 0.95 * labelled.count()


def test_anomaly_scores_match_brute_force_medians(spark):
    rows = [(f"r{i}", "s", f"2024-01-15T00:{i:02d}:00Z", v, "°C") for i, v in enumerate([1.0, 2.0, 2.0, 3.0, 50.0, float("nan"), None])]
    df = spark.createDataFrame(rows, "reading_id string, sensor_id string, timestamp string, value double, unit string")
    got = {r.reading_id: r for r in models.anomaly_scores(df).collect()}
    finite = [1.0, 2.0, 2.0, 3.0, 50.0]
    median = statistics.median(finite)
    mad = statistics.median(abs(v - median) for v in finite)
    assert got["r0"].median == median and got["r0"].mad == mad
    assert abs(got["r4"].score - abs(50.0 - median) / (1.4826 * mad)) < 1e-9
    assert got["r4"].is_anomaly and not got["r1"].is_anomaly
    assert got["r5"].score is None and got["r6"].score is None


def test_profiles_and_clusters(spark, sf001):
    profiles = models.daily_profiles(tables.readings(spark, sf001), tables.sensors(spark, sf001))
    clusters = models.cluster_profiles(profiles, k=3)
    assert clusters.count() == profiles.count() > 0
    assert {r.cluster for r in clusters.collect()} <= {0, 1, 2}


def test_forecast_covers_next_day(spark, sf001):
    got = jobs.temperature_forecast_by_location(spark, sf001).collect()
    by_location = group(got, lambda r: r.location)
    for rows in by_location.values():
        hours = sorted(r.forecast_hour for r in rows)
        assert len(hours) == len(set(hours)) == 24
        assert (hours[0], hours[-1]) == (dt.datetime(2024, 1, 22), dt.datetime(2024, 1, 22, 23))
        assert all(0 <= r.n_days <= 7 for r in rows)
    exact = analytics.hourly_max_temperature_by_location(spark, sf001)
    week = exact.where("window_start >= '2024-01-15' AND window_start < '2024-01-22' AND NOT isnan(max_temperature)")
    assert set(by_location) == {r.location for r in week.select("location").distinct().collect()}


def _hourly_rows(sensor, days, shape):
    """Made-up hourly readings whose value follows ``shape(hour)`` every day."""
    rows = []
    for day in range(days):
        for hour in range(24):
            t = dt.datetime(2024, 1, 15 + day, hour, 0, 0)
            rows.append((f"{sensor}-{day}-{hour}", sensor, t.strftime("%Y-%m-%dT%H:%M:%SZ"), shape(hour), "°C"))
    return rows


SCHEMA = "reading_id string, sensor_id string, timestamp string, value double, unit string"


def test_clusters_separate_distinct_daily_shapes(spark):
    def warm_noon(h):
        return 2.0 + (6.0 if 10 <= h <= 16 else 0.0)

    def flat(h):
        return -3.0

    rows = []
    for i in range(3):
        rows += _hourly_rows(f"w{i}", 2, lambda h, i=i: warm_noon(h) + 0.01 * i)
        rows += _hourly_rows(f"f{i}", 2, lambda h, i=i: flat(h) + 0.01 * i)
    readings = spark.createDataFrame(rows, SCHEMA)
    sensors = spark.createDataFrame(
        [(f"{k}{i}", "A", "temperature") for k in "wf" for i in range(3)], "sensor_id string, location string, sensor_type string"
    )
    got = {r.sensor_id: r.cluster for r in models.cluster_profiles(models.daily_profiles(readings, sensors), k=2).collect()}
    assert len({got[f"w{i}"] for i in range(3)}) == 1
    assert len({got[f"f{i}"] for i in range(3)}) == 1
    assert got["w0"] != got["f0"]


def test_forecast_repeats_a_stable_daily_pattern(spark):
    def shape(h):
        return round(1.0 + 0.25 * h, 2)

    readings = spark.createDataFrame(_hourly_rows("s1", 7, shape), SCHEMA)
    sensors = spark.createDataFrame([("s1", "A", "temperature")], "sensor_id string, location string, sensor_type string")
    got = models.forecast_hourly_max(readings, sensors).collect()
    assert len(got) == 24
    for r in got:
        assert r.forecast_hour.date() == dt.date(2024, 1, 22)
        assert r.forecast_max == shape(r.forecast_hour.hour) and r.n_days == 7


def test_anomaly_scores_flag_planted_faults(spark, sf001):
    scored = jobs.reading_anomaly_scores(spark, sf001)
    faults = scored.where(F.col("value").isin(85.0, -127.0, 9999.99, -273.15))
    assert faults.count() > 0
    assert faults.where(~F.col("is_anomaly")).count() == 0
    normal = scored.where(F.col("value").between(-5.0, 10.0) | F.col("value").between(30.0, 70.0))
    assert normal.where(F.col("is_anomaly")).count() <= 0.01 * normal.count()


def test_profile_cluster_job_names_locations(spark, sf001):
    got = jobs.sensor_profile_clusters(spark, sf001)
    assert got.columns == ["sensor_id", "locations", "cluster", "mean_level"]
    rows = got.collect()
    assert rows and all(r.locations is not None for r in rows)
