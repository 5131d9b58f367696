"""Merging the files of streaming tables, and what refreshes leave in storage."""

import os

import pytest
from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from frostline.jobs.workspace import new_workspace
from frostline.plans import batch_tables, tables, warehouse
from frostline.schema import FACT_READINGS
from frostline.sources import topic as topics

READING_DDL = "reading_id string, sensor_id string, timestamp string, value double, unit string"


def readings(spark, ids):
    return spark.createDataFrame([(f"r{i}", "s1", "2024-01-15T00:00:00Z", 1.0, None) for i in ids], READING_DDL)


def data_files(folder):
    return [f for _, _, files in os.walk(folder.removeprefix("file:")) for f in files if f.endswith(".parquet")]


@pytest.fixture()
def ingested(spark):
    """A readings table filled by three runs, with a repeated reading, and how to run again."""
    ws = new_workspace(spark, "merge")
    topic = topics.FolderTopic(path=ws.path("topic"))

    def run(ids):
        topics.publish(readings(spark, ids).repartition(4), topic)
        return warehouse.ingest_readings(spark, topic, ws.database, ws.root)

    for ids in (range(20), [3, *range(20, 30)], range(30, 40)):
        run(ids)
    return ws, run


def test_merging_keeps_rows_comment_and_progress(spark, ingested):
    ws, run = ingested
    name = ws.table(FACT_READINGS)
    before, comment = spark_rows(spark.table(name)), tables.table_comment(spark, name)
    assert len(before) == 41
    small = len(data_files(batch_tables.table_folder(spark, name)))
    reader = spark.table(name)
    merged = batch_tables.merge_files(spark, FACT_READINGS, ws.database)
    assert_same_rows(spark_rows(merged), before)
    assert len(data_files(batch_tables.table_folder(spark, name))) == 1 < small
    assert tables.table_comment(spark, name) == comment
    assert reader.count() == 41
    assert_same_rows(spark_rows(batch_tables.merge_files(spark, FACT_READINGS, ws.database)), before)
    assert_same_rows(spark_rows(run([50, 51])), before + spark_rows(readings(spark, [50, 51])))


def test_a_failed_merge_leaves_the_table(spark, ingested, monkeypatch):
    ws, run = ingested
    broken = spark.table(ws.table(FACT_READINGS)).withColumn("value", F.raise_error(F.lit("disk full")).cast("double"))
    monkeypatch.setattr(batch_tables, "current_table", lambda *_: broken)
    with pytest.raises(Exception, match="disk full"):
        batch_tables.merge_files(spark, FACT_READINGS, ws.database)
    monkeypatch.undo()
    assert spark.table(ws.table(FACT_READINGS)).count() == 41
    assert run([60]).count() == 42


def test_a_repeated_micro_batch_adds_nothing(spark, ingested):
    ws, _ = ingested
    name = ws.table(FACT_READINGS)
    checkpoint = tables.checkpoint_of(spark, name)
    # as after a crash between storing the last micro-batch and noting its end
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    for file in (f"{checkpoint}/commits/{last}", f"{checkpoint}/commits/.{last}.crc"):
        if os.path.exists(file):
            os.remove(file)
    topic = topics.FolderTopic(path=ws.path("topic"))
    assert warehouse.ingest_readings(spark, topic, ws.database, ws.root).count() == 41


def test_tables_read_as_streams_are_not_merged(spark, ingested):
    ws, _ = ingested
    tables.set_properties(spark, ws.table(FACT_READINGS), {batch_tables.READER_PROPERTY: "maxima"})
    with pytest.raises(ValueError, match="maxima"):
        batch_tables.merge_files(spark, FACT_READINGS, ws.database)


def test_refreshes_leave_two_versions_and_running_reads_intact(spark):
    ws = new_workspace(spark, "versions")
    for k in range(10):
        reader = tables.current_table(spark, ws.table("t")) if k else None
        tables.materialize(readings(spark, range(k + 1)), "t", ws.database, "kept")
        if reader:
            assert reader.count() == k
    assert len(os.listdir(ws.path("warehouse", "t-versions"))) == 2
    changed = tables.materialize(readings(spark, range(3)).select("reading_id"), "t", ws.database)
    assert changed.columns == ["reading_id"] and changed.count() == 3
    assert tables.table_comment(spark, ws.table("t")) == "kept"
    assert [t.name for t in spark.catalog.listTables(ws.database) if not t.isTemporary] == ["t"]
