import datetime as dt

from brute import parse_time, table
from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from frostline.functions.timeparse import parse_event_time, utc_day
from frostline.jobs import analytics, lifecycle, streams
from frostline.jobs.workspace import new_workspace
from frostline.operators import codec, flagship, quality, series
from frostline.plans import warehouse
from frostline.sources import tables
from frostline.sources import topic as topics
from frostline.streaming import jobs as streaming
from test_quality import decode_expected


def _decoded(spark, d):
    return codec.decode_messages(tables.reading_messages(spark, d))


def test_hourly_max_stream_equals_batch_rule(spark, sf001):
    expected = series.hourly_max_temperature_by_location(_decoded(spark, sf001), tables.sensors(spark, sf001))
    assert_same_rows(spark_rows(streams.stream_hourly_max_by_location(spark, sf001)), spark_rows(expected))


def test_latest_upsert_equals_batch_rule(spark, odd_dir):
    expected = series.latest_reading_per_sensor(_decoded(spark, odd_dir))
    assert_same_rows(spark_rows(streams.stream_latest_reading_upsert(spark, odd_dir)), spark_rows(expected))


def test_latest_upsert_is_independent_of_batching(spark, sf001):
    ws = new_workspace(spark, "batches")
    topic = topics.FolderTopic(path=ws.path("topic"), files_per_batch=1)
    messages = tables.reading_messages(spark, sf001)
    # Late messages (highest offsets) arrive in a later batch than newer readings.
    for part in range(3):
        topics.append_messages(messages.where(F.pmod(F.col("offset"), F.lit(3)) == part), topic)
    got = streaming.latest_reading_upsert(spark, topic, ws.database, ws.path("ckpt"))
    expected = series.latest_reading_per_sensor(_decoded(spark, sf001))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_dedup_stream_keeps_each_id_once(spark, odd_dir):
    got = streams.stream_dedup_readings(spark, odd_dir)
    decoded = _decoded(spark, odd_dir).where(F.col("reading_id").isNotNull())
    assert got.count() == got.select("reading_id").distinct().count() == decoded.select("reading_id").distinct().count()
    assert got.subtract(decoded).count() == 0


def test_counts_alerts_and_progress(spark, sf001):
    decoded = _decoded(spark, sf001)
    assert_same_rows(
        spark_rows(streams.stream_message_counts_by_sensor(spark, sf001)),
        spark_rows(decoded.groupBy("sensor_id").count()),
    )
    sensors = flagship.temperature_sensors(tables.sensors(spark, sf001)).select("sensor_id", "location")
    alerts = decoded.where((F.col("value") > 8.0) & ~F.isnan("value")).join(sensors, "sensor_id").select(
        "reading_id", "sensor_id", "location", "timestamp", "value"
    )
    assert_same_rows(spark_rows(streams.stream_threshold_alerts(spark, sf001)), spark_rows(alerts))
    messages = tables.reading_messages(spark, sf001)
    progress = messages.groupBy("partition").agg(
        F.min("offset"), F.max("offset"), F.count(F.lit(1))
    )
    assert_same_rows(spark_rows(streams.stream_consumer_progress(spark, sf001)), spark_rows(progress))


def test_late_arrivals(spark, sf001):
    expected = []
    for m in table(sf001, "reading_messages"):
        event = parse_time(decode_expected(m["value"])[2])
        if event is None:
            continue
        broker = m["timestamp"]
        if broker.tzinfo is not None:
            broker = broker.astimezone(dt.timezone.utc).replace(tzinfo=None)
        lateness = broker - event
        if lateness > dt.timedelta(hours=1):
            expected.append((m["partition"], m["offset"], event, broker, int(lateness.total_seconds() // 1)))
    assert_same_rows(spark_rows(streams.stream_late_arrivals(spark, sf001)), expected)


def test_dated_folder_and_quarantine(spark, odd_dir):
    decoded = _decoded(spark, odd_dir)
    dated = decoded.withColumn("day", utc_day(parse_event_time(F.col("timestamp"))))
    assert_same_rows(spark_rows(streams.stream_to_dated_folder(spark, odd_dir)), spark_rows(dated))
    good = streams.stream_ingest_with_quarantine(spark, odd_dir)
    bad = quality.payload_quarantine(tables.reading_messages(spark, odd_dir))
    messages = tables.reading_messages(spark, odd_dir)
    assert good.count() + bad.count() == messages.count()
    good_messages = messages.join(bad.select("partition", "offset"), ["partition", "offset"], "left_anti")
    assert_same_rows(spark_rows(good), spark_rows(codec.decode_messages(good_messages)))


def test_watermarked_windows_are_a_subset_of_exact_windows(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in spark_rows(streams.stream_hourly_max_by_location(spark, sf001))}
    closed = spark_rows(streams.stream_windowed_max_with_watermark(spark, sf001))
    assert closed
    for location, start, value in closed:
        assert (location, start) in exact
        assert value <= exact[(location, start)] or value != value


def test_stream_restart_keeps_rows_once(spark, sf001):
    ws = new_workspace(spark, "restart")
    topic = topics.FolderTopic(path=ws.path("topic"))
    messages = tables.reading_messages(spark, sf001)
    topics.append_messages(messages.where(F.col("offset") % 2 == 0), topic)
    warehouse.ingest_readings(spark, topic, ws.database, ws.root)
    topics.append_messages(messages.where(F.col("offset") % 2 == 1), topic)
    warehouse.ingest_readings(spark, topic, ws.database, ws.root)
    got = warehouse.ingest_readings(spark, topic, ws.database, ws.root)
    assert_same_rows(spark_rows(got), spark_rows(codec.decode_messages(messages)))


def test_message_publish_job(spark, sf001):
    once = lifecycle.message_publish(spark, sf001)
    assert once.select("topic").distinct().collect()[0][0] == "readings"
    assert_same_rows(spark_rows(codec.decode_messages(once)), spark_rows(tables.readings(spark, sf001)), digits=17)


def test_batch_flagship_unchanged_by_time_parse(spark, sf001):
    assert analytics.timestamp_normalize(spark, sf001).count() == tables.readings(spark, sf001).count()


def test_dedup_restart_never_stores_an_id_twice(spark, sf001):
    ws = new_workspace(spark, "dedup-restart")
    topic = topics.FolderTopic(path=ws.path("topic"))
    messages = tables.reading_messages(spark, sf001)
    topics.append_messages(messages.where(F.col("offset") % 2 == 0), topic)
    streaming.dedup_ingest(spark, topic, ws.database, ws.root)
    # The second load repeats every message of the first one, as retries at new offsets would.
    topics.append_messages(messages, topic)
    got = streaming.dedup_ingest(spark, topic, ws.database, ws.root)
    ids = codec.decode_messages(messages).where(F.col("reading_id").isNotNull()).select("reading_id").distinct()
    assert got.count() == got.select("reading_id").distinct().count() == ids.count()


def test_stream_sql_aggregate_is_independent_of_batch_boundaries(spark, sf001):
    ws = new_workspace(spark, "boundaries")
    topic = topics.FolderTopic(path=ws.path("topic"), files_per_batch=2)
    sensors_path = tables.table_path(sf001, tables.SENSORS)
    messages = tables.reading_messages(spark, sf001)
    for part in range(3):
        topics.append_messages(messages.where(F.pmod(F.col("offset"), F.lit(3)) == part), topic)
        got = warehouse.run_stream_sql(spark, sensors_path, topic, ws.database, ws.root)
    expected = flagship.max_temperature_by_location(_decoded(spark, sf001), tables.sensors(spark, sf001))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    assert spark.table(ws.table("fact_readings")).count() == messages.count()


def test_kafka_topic_is_wired_to_the_kafka_source(spark):
    from frostline.schema import MESSAGE_SCHEMA

    # A made-up broker address: nothing is contacted before a query starts.
    topic = topics.KafkaTopic("broker.invalid:9092", "readings", {"maxOffsetsPerTrigger": "1000"})
    try:
        stream = topics.read_stream(spark, topic)
    except Exception as error:
        assert "kafka" in str(error).lower()
        return
    assert [f.name for f in stream.schema.fields] == [f.name for f in MESSAGE_SCHEMA.fields]
