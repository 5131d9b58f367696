"""Models learned from the readings: sensor type, daily profiles, anomalies, forecasts.

All features are per-sensor or per-location aggregates computed with partial
aggregation (medians with ``percentile_approx``), so a sensor that sends a
third of the readings is summarized like any other. Training uses Spark ML
(logistic regression, k-means), which iterates over distributed feature rows;
the feature tables have one row per sensor, never one per reading.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.timeparse import MICROS_PER_HOUR, utc_day, utc_hour
from frostline.operators.flagship import temperature_sensors
from frostline.operators.series import hourly_max_temperature_by_location, timed
from frostline.schema import CELSIUS, HUMIDITY, RELATIVE_HUMIDITY, TEMPERATURE
from frostline.session import storage_root

MIN_READINGS = 5
FEATURES = ["p10", "p50", "p90", "share_celsius", "share_humidity_unit"]


def _finite(df: DataFrame) -> DataFrame:
    value = F.col("value")
    return df.where(F.col("sensor_id").isNotNull() & value.isNotNull() & ~F.isnan(value))


def _utc_hour_of_day(ts) -> F.Column:
    return (F.pmod(F.unix_micros(ts), F.lit(24 * MICROS_PER_HOUR)) / F.lit(MICROS_PER_HOUR)).cast("int")


def sensor_features(readings: DataFrame) -> DataFrame:
    """Per sensor id: robust value quantiles and unit shares over its finite readings."""
    return (
        _finite(readings)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], 1000).alias("q"),
            F.avg((F.col("unit") == F.lit(CELSIUS)).cast("double")).alias("share_celsius"),
            F.avg((F.col("unit") == F.lit(RELATIVE_HUMIDITY)).cast("double")).alias("share_humidity_unit"),
        )
        .select(
            "sensor_id",
            "n_values",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
            F.coalesce("share_celsius", F.lit(0.0)).alias("share_celsius"),
            F.coalesce("share_humidity_unit", F.lit(0.0)).alias("share_humidity_unit"),
        )
    )


def sensor_labels(sensors: DataFrame) -> DataFrame:
    """``sensor_id, label``: the registry type where all of a sensor's typed rows agree."""
    typed = sensors.where(F.col("sensor_type").isin(TEMPERATURE, HUMIDITY))
    agreed = typed.groupBy("sensor_id").agg(
        F.min("sensor_type").alias("lo"), F.max("sensor_type").alias("hi")
    )
    return agreed.where(F.col("lo") == F.col("hi")).select("sensor_id", F.col("lo").alias("label"))


def is_held_out(sensor_id) -> F.Column:
    """Sensors kept away from training: ids ending in 0 or 5."""
    return F.coalesce(sensor_id.rlike("[05]$"), F.lit(False))


def train_type_classifier(examples: DataFrame) -> PipelineModel:
    """Logistic regression on scaled features; ``examples`` carry ``label``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    classifier = LogisticRegression(featuresCol="features", labelCol="is_temperature", maxIter=100, regParam=0.001)
    data = examples.withColumn("is_temperature", (F.col("label") == F.lit(TEMPERATURE)).cast("double"))
    return Pipeline(stages=[assembler, scaler, classifier]).fit(data)


def classify_sensor_types(
    readings: DataFrame, sensors: DataFrame, model_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Predict a type for each registered sensor with enough readings.

    Returns ``(predictions, metrics)``: predictions are ``sensor_id,
    predicted_type, label``; metrics holds the accuracy on the labelled
    training and held-out sensors. The fitted model is saved to
    ``model_path`` when one is given.
    """
    registered = sensors.select("sensor_id").distinct()
    features = sensor_features(readings).where(F.col("n_values") >= MIN_READINGS).join(
        registered, "sensor_id", "left_semi"
    )
    # One row per sensor, used for training, scoring and metrics: computed once.
    storage_root(readings.sparkSession)
    labelled = features.join(sensor_labels(sensors), "sensor_id", "left").checkpoint()
    training = labelled.where(F.col("label").isNotNull() & ~is_held_out(F.col("sensor_id")))
    model = train_type_classifier(training)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(labelled)
    predictions = scored.select(
        "sensor_id",
        F.when(F.col("prediction") == 1.0, F.lit(TEMPERATURE)).otherwise(F.lit(HUMIDITY)).alias("predicted_type"),
        "label",
    )
    metrics = (
        predictions.where(F.col("label").isNotNull())
        .withColumn("split", F.when(is_held_out(F.col("sensor_id")), "held_out").otherwise("training"))
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("sensors"),
            F.avg((F.col("predicted_type") == F.col("label")).cast("double")).alias("accuracy"),
        )
    )
    return predictions, metrics


def daily_profiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per temperature sensor: median temperature for each UTC hour of day (h00..h23)."""
    ids = temperature_sensors(sensors).select("sensor_id")  # repeats don't matter, and Spark can split this join
    rows = _finite(timed(readings)).join(ids, "sensor_id", "left_semi").withColumn(
        "hour_of_day", _utc_hour_of_day(F.col("event_time"))
    )
    hourly = rows.groupBy("sensor_id", "hour_of_day").agg(
        F.percentile_approx("value", 0.5, 1000).alias("median_value")
    )
    profile = hourly.groupBy("sensor_id").pivot("hour_of_day", list(range(24))).agg(F.first("median_value"))
    overall = hourly.groupBy("sensor_id").agg(F.avg("median_value").alias("overall"))
    profile = profile.join(overall, "sensor_id")
    return profile.select(
        "sensor_id",
        *[F.coalesce(F.col(str(h)), F.col("overall")).alias(f"h{h:02d}") for h in range(24)],
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means over the 24-hour profiles: ``sensor_id, cluster`` and the profile's mean level."""
    hours = [f"h{h:02d}" for h in range(24)]
    # One row per sensor; k-means passes over it many times, so it is computed once.
    storage_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    assembled = VectorAssembler(inputCols=hours, outputCol="features").transform(profiles)
    n = profiles.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select(
        "sensor_id",
        F.col("cluster").cast("int").alias("cluster"),
        (sum(F.col(h) for h in hours) / F.lit(24.0)).alias("mean_level"),
    )


def anomaly_scores(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Robust z-score of every reading against its own sensor's median and MAD.

    score = |value - median| / (1.4826 * MAD), with the MAD floored at the
    0.01 resolution of the readings; NaN and null values get no score.
    """
    rows = timed(readings)
    finite = _finite(rows)
    storage_root(readings.sparkSession)
    medians = finite.groupBy("sensor_id").agg(F.percentile_approx("value", 0.5, 10_000).alias("median")).checkpoint()
    spread = (
        finite.join(medians, "sensor_id")
        .groupBy("sensor_id", "median")
        .agg(F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, 10_000).alias("mad"))
        .checkpoint()  # so that Spark can split a sensor with very many readings in the join below
    )
    scale = F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(0.01))
    scored = rows.join(spread, "sensor_id", "left").withColumn(
        "score",
        F.when(F.col("value").isNotNull() & ~F.isnan("value"), F.abs(F.col("value") - F.col("median")) / scale),
    )
    return scored.select(
        "reading_id",
        "sensor_id",
        "event_time",
        "value",
        "median",
        "mad",
        "score",
        F.coalesce(F.col("score") > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


def forecast_hourly_max(
    readings: DataFrame, sensors: DataFrame, last_day: str = "2024-01-21", history_days: int = 7
) -> DataFrame:
    """Hourly maximum temperature of the day after ``last_day`` per location, from the days up to it.

    Seasonal median: for each location and hour of day, the median over the
    last ``history_days`` days of that hour's maximum (NaN maxima skipped).
    Every location with data in those days gets all 24 hours; an hour of day
    without data takes the median of the location's other hours, with 0 as its
    ``n_days``.
    """
    storage_root(readings.sparkSession)
    last = F.to_date(F.lit(last_day))
    day = utc_day(F.col("window_start"))
    recent = (
        hourly_max_temperature_by_location(readings, sensors)
        .where(F.col("max_temperature").isNotNull() & ~F.isnan("max_temperature"))
        .where(F.datediff(last, day).between(0, history_days - 1))
        .select("location", "max_temperature", day.alias("day"), _utc_hour_of_day(F.col("window_start")).alias("hour"))
        .checkpoint()
    )
    seasonal = recent.groupBy("location", "hour").agg(
        F.percentile_approx("max_temperature", 0.5, 1000).alias("seasonal"), F.countDistinct("day").alias("days")
    )
    usual = recent.groupBy("location").agg(F.percentile_approx("max_temperature", 0.5, 1000).alias("usual"))
    hours = usual.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).alias("h")
    s = seasonal.alias("s")
    same = F.col("h.location").eqNullSafe(F.col("s.location")) & (F.col("h.hour") == F.col("s.hour"))
    start = F.unix_date(F.date_add(last, 1)).cast("long") * F.lit(24 * MICROS_PER_HOUR)
    return hours.join(s, same, "left").select(
        F.col("h.location").alias("location"),
        utc_hour(F.timestamp_micros(start + F.col("h.hour").cast("long") * F.lit(MICROS_PER_HOUR))).alias("forecast_hour"),
        F.coalesce("seasonal", "usual").alias("forecast_max"),
        F.coalesce("days", F.lit(0)).cast("long").alias("n_days"),
    )
