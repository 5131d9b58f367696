import os

import pytest
from helpers import assert_matches_sql, assert_same_rows, spark_rows
from pyspark.sql import functions as F

from frostline.jobs import lifecycle
from frostline.jobs.workspace import new_workspace
from frostline.operators import codec, flagship
from frostline.plans import audit, merge, tables, warehouse
from frostline.schema import DIM_SENSORS, FACT_READINGS, FACT_WAREHOUSE_TEMPERATURE
from frostline.sources import parquet
from frostline.sources import tables as inputs
from frostline.sources import topic as topics

READING_DDL = "reading_id string, sensor_id string, timestamp string, value double, unit string"
SENSOR_DDL = "sensor_id string, location string, sensor_type string"


def _readings(spark, ids, sensor="s1", value=5.0):
    return spark.createDataFrame(
        [(f"r{i}", sensor, "2024-01-15T00:00:00Z", value + i, "°C") for i in ids], READING_DDL
    )


def _sensors(spark):
    return spark.createDataFrame(
        [("s1", "A", "temperature"), ("s2", "B", "humidity"), ("s1", "C", "temperature")], SENSOR_DDL
    )


def test_materialize_replaces_and_keeps_comment(spark):
    ws = new_workspace(spark, "t")
    tables.materialize(_readings(spark, range(5)), "t", ws.database, "first comment")
    tables.materialize(_readings(spark, range(2)), "t", ws.database)
    assert spark.table(ws.table("t")).count() == 2
    assert spark.catalog.getTable(ws.table("t")).description == "first comment"


def test_failed_rebuild_leaves_previous_table(spark):
    ws = new_workspace(spark, "t")
    tables.materialize(_readings(spark, range(3)), "t", ws.database, "kept")
    failing = _readings(spark, range(3)).withColumn("value", F.raise_error(F.lit("broken input")))
    with pytest.raises(Exception):
        tables.materialize(failing, "t", ws.database)
    assert spark.table(ws.table("t")).count() == 3
    assert audit.stored_tables(spark, ws.database) == ["t"]


def test_stream_and_view_kinds_are_refused(spark, tmp_path):
    ws = new_workspace(spark, "t")
    stream = spark.readStream.schema(READING_DDL).parquet(str(tmp_path))
    with pytest.raises(ValueError):
        tables.materialize(stream, "v", ws.database)
    with pytest.raises(ValueError):
        tables.append_stream(_readings(spark, range(2)), "s", ws.root, ws.database)


def test_streaming_table_lifecycle_counts(spark):
    """Source rows vs stored rows: 5/5, 8/8, 8/8, then 2 new rows give 10, full refresh 2."""
    ws = new_workspace(spark, "life")
    topic = topics.FolderTopic(path=ws.path("topic"))
    source = ws.path("source")

    def stream_run(full=False):
        return warehouse.ingest_readings(spark, topic, ws.database, ws.root, full_refresh=full).count()

    def view_run():
        return tables.materialize(spark.read.parquet(source), "mv", ws.database).count()

    first = _readings(spark, range(5))
    parquet.write_parquet(first, source)
    topics.publish(first, topic)
    assert (view_run(), stream_run()) == (5, 5)
    more = _readings(spark, range(5, 8))
    parquet.write_parquet(more, source, parquet.APPEND)
    topics.publish(more, topic)
    assert (view_run(), stream_run()) == (8, 8)
    assert (view_run(), stream_run()) == (8, 8)
    # The source now holds only two new rows: the topic expired the old files.
    old_files = [f for f in os.listdir(topic.path) if f.endswith(".parquet")]
    replacement = _readings(spark, range(100, 102))
    parquet.write_parquet(replacement, source)
    topics.publish(replacement, topic)
    for name in old_files:
        os.remove(os.path.join(topic.path, name))
    assert (view_run(), stream_run()) == (2, 10)
    assert stream_run(full=True) == 2
    assert stream_run() == 2


def test_full_refresh_refuses_a_table_without_its_checkpoint(spark):
    ws = new_workspace(spark, "pair")
    tables.materialize(_readings(spark, range(2)), FACT_READINGS, ws.database)
    topic = topics.FolderTopic(path=ws.path("topic"))
    topics.publish(_readings(spark, range(2)), topic)
    with pytest.raises(ValueError):
        warehouse.ingest_readings(spark, topic, ws.database, ws.root)
    assert warehouse.ingest_readings(spark, topic, ws.database, ws.root, full_refresh=True).count() == 2


def test_selective_refresh_does_not_cascade(spark):
    ws = new_workspace(spark, "sel")
    sensors_path, readings_path = ws.path("sensors"), ws.path("readings")
    parquet.write_parquet(_sensors(spark), sensors_path)
    parquet.write_parquet(_readings(spark, range(5)), readings_path)
    first = spark_rows(warehouse.run_batch(spark, sensors_path, readings_path, ws.database))
    assert sorted(first) == [("A", 9.0), ("C", 9.0)]
    parquet.write_parquet(_readings(spark, range(5, 8)), readings_path, parquet.APPEND)
    stale = warehouse.run_batch(spark, sensors_path, readings_path, ws.database, refresh=[FACT_WAREHOUSE_TEMPERATURE])
    assert sorted(spark_rows(stale)) == [("A", 9.0), ("C", 9.0)]
    up = warehouse.run_batch(spark, sensors_path, readings_path, ws.database, refresh=[FACT_READINGS])
    assert sorted(spark_rows(up)) == [("A", 9.0), ("C", 9.0)]
    assert spark.table(ws.table(FACT_READINGS)).count() == 8
    down = warehouse.run_batch(spark, sensors_path, readings_path, ws.database, refresh=[FACT_WAREHOUSE_TEMPERATURE])
    assert sorted(spark_rows(down)) == [("A", 12.0), ("C", 12.0)]


def test_batch_python_and_sql_agree_and_store_comments(spark, sf001):
    py = lifecycle.batch_python_run(spark, sf001)
    sql = lifecycle.batch_sql_run(spark, sf001)
    assert_same_rows(spark_rows(py), spark_rows(sql))
    assert_matches_sql(py, sf001, flagship.MAX_TEMPERATURE_BY_LOCATION_SQL)


def test_catalog_audit_counts(spark, sf001, capsys):
    got = spark_rows(lifecycle.catalog_audit(spark, sf001))
    n_sensors = inputs.sensors(spark, sf001).count()
    n_readings = inputs.readings(spark, sf001).count()
    n_locations = flagship.max_temperature_by_location(
        inputs.readings(spark, sf001), inputs.sensors(spark, sf001)
    ).count()
    assert got == [(DIM_SENSORS, n_sensors), (FACT_READINGS, n_readings), (FACT_WAREHOUSE_TEMPERATURE, n_locations)]
    assert "max_temperature" in capsys.readouterr().out


def test_audit_of_empty_database(spark):
    ws = new_workspace(spark, "empty")
    assert audit.audit_tables(spark, ws.database).collect() == []


def test_table_comments(spark, sf001):
    ws = new_workspace(spark, "comments")
    warehouse.run_batch(
        spark, inputs.table_path(sf001, "sensors"), inputs.table_path(sf001, "readings"), ws.database
    )
    comments = {t: spark.catalog.getTable(ws.table(t)).description for t in (DIM_SENSORS, FACT_READINGS, FACT_WAREHOUSE_TEMPERATURE)}
    assert comments == {
        DIM_SENSORS: "Sensors dimensional table",
        FACT_READINGS: "Fact table with sensors readings ",
        FACT_WAREHOUSE_TEMPERATURE: "Fact table of temperature statistics per location",
    }


def test_preview_and_temporary_view(spark, sf001):
    rows = lifecycle.table_preview(spark, sf001).collect()
    full = {tuple(r) for r in inputs.sensors(spark, sf001).collect()}
    assert len(rows) == 2 and all(tuple(r) in full for r in rows)
    view = lifecycle.temporary_view(spark, sf001)
    assert_matches_sql(view, sf001, flagship.TEMPERATURE_READINGS_SQL)
    names = [t.name for t in spark.catalog.listTables() if not t.isTemporary]
    assert "temperature_readings" not in names


def test_publish_appends_and_round_trips(spark, sf001):
    ws = new_workspace(spark, "pub")
    topic = topics.FolderTopic(path=ws.path("topic"))
    readings = inputs.readings(spark, sf001)
    topics.publish(readings.repartition(5), topic)
    topics.publish(readings.limit(10), topic)
    messages = topics.read_batch(spark, topic)
    assert messages.count() == readings.count() + 10
    assert messages.where(F.col("key").isNotNull()).count() == 0
    once = lifecycle.message_publish(spark, sf001)
    assert once.columns == ["key", "value", "topic"]
    assert_same_rows(spark_rows(codec.decode_messages(once)), spark_rows(readings), digits=17)


def test_write_if_absent_keeps_first(spark):
    ws = new_workspace(spark, "absent")
    target = ws.path("s")
    parquet.write_parquet(_readings(spark, range(3)), target, parquet.IF_ABSENT)
    parquet.write_parquet(_readings(spark, range(10, 20)), target, parquet.IF_ABSENT)
    assert sorted(r.reading_id for r in spark.read.parquet(target).collect()) == ["r0", "r1", "r2"]
    parquet.write_parquet(_readings(spark, range(10, 12)), target, parquet.REPLACE)
    assert sorted(r.reading_id for r in spark.read.parquet(target).collect()) == ["r10", "r11"]


def test_merge_by_key(spark):
    current = spark.createDataFrame(
        [("a", "A", "t"), ("a", "A", "t"), ("b", "B", "t"), (None, "N", "t"), ("c", "C", "t")], SENSOR_DDL
    )
    updates = spark.createDataFrame(
        [("b", "Z", "t"), ("b", "Z", "t"), ("b", "Y", "t"), ("d", "D", "t"), (None, "M", "t")], SENSOR_DDL
    )
    got = spark_rows(merge.merged_rows(current, updates, "sensor_id"))
    assert_same_rows(
        got,
        [("a", "A", "t"), ("a", "A", "t"), (None, "N", "t"), ("c", "C", "t"),
         ("b", "Z", "t"), ("b", "Y", "t"), ("d", "D", "t"), (None, "M", "t")],
    )
    ws = new_workspace(spark, "merge")
    tables.materialize(current, "dim", ws.database, "registry")
    merged = merge.merge_by_key(spark, "dim", updates, "sensor_id", ws.database)
    assert merged.count() == 8
    assert spark.catalog.getTable(ws.table("dim")).description == "registry"


def test_stream_sql_state_survives_restart_and_sensor_move(spark):
    ws = new_workspace(spark, "move")
    sensors_path = ws.path("sensors")
    topic = topics.FolderTopic(path=ws.path("topic"))
    parquet.write_parquet(_sensors(spark), sensors_path)
    topics.publish(_readings(spark, range(3)), topic)
    first = warehouse.run_stream_sql(spark, sensors_path, topic, ws.database, ws.root)
    assert sorted(spark_rows(first)) == [("A", 7.0), ("C", 7.0)]
    moved = spark.createDataFrame([("s1", "Z", "temperature")], SENSOR_DDL)
    parquet.write_parquet(moved, sensors_path)
    topics.publish(_readings(spark, [0], value=1.0), topic)
    second = warehouse.run_stream_sql(spark, sensors_path, topic, ws.database, ws.root)
    assert sorted(spark_rows(second)) == [("A", 7.0), ("C", 7.0), ("Z", 1.0)]
    again = warehouse.run_stream_sql(spark, sensors_path, topic, ws.database, ws.root)
    assert sorted(spark_rows(again)) == [("A", 7.0), ("C", 7.0), ("Z", 1.0)]
    recomputed = warehouse.run_stream(
        spark, sensors_path, topic, ws.database, ws.root, refresh=[DIM_SENSORS, FACT_WAREHOUSE_TEMPERATURE]
    )
    assert sorted(spark_rows(recomputed)) == [("Z", 7.0)]


def test_stream_python_and_sql_match_batch_rule(spark, sf001):
    messages = inputs.reading_messages(spark, sf001)
    sensors = inputs.sensors(spark, sf001)
    expected = spark_rows(flagship.max_temperature_by_location(codec.decode_messages(messages), sensors))
    assert_same_rows(spark_rows(lifecycle.stream_python_run(spark, sf001)), expected)
    assert_same_rows(spark_rows(lifecycle.stream_sql_run(spark, sf001)), expected)


def test_rerun_without_new_input(spark, sf001):
    got = dict(spark_rows(lifecycle.rerun_without_new_input(spark, sf001)))
    assert got[FACT_READINGS] == inputs.reading_messages(spark, sf001).count()
    assert got[DIM_SENSORS] == inputs.sensors(spark, sf001).count()


def test_unique_workspaces(spark):
    a, b = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert a.root != b.root and a.database != b.database


def test_store_split_makes_every_part_a_table(spark):
    ws = new_workspace(spark, "split")
    df = _readings(spark, range(4)).withColumn("part", F.lit("kept"))
    stored = tables.store_split(
        df,
        "part",
        ws.path("split"),
        {"kept": ("kept_rows", ["reading_id", "value"], "kept"), "dropped": ("dropped_rows", ["reading_id"], None)},
        ws.database,
    )
    assert stored["kept"].columns == ["reading_id", "value"] and stored["kept"].count() == 4
    assert stored["dropped"].count() == 0
    assert spark.catalog.getTable(ws.table("kept_rows")).description == "kept"
