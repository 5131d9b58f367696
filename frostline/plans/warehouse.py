"""The warehouse-temperature jobs: three stored tables, in batch or streaming form.

Every form stores the same three tables in a database:

* ``dim_sensors``: the sensor registry, a materialized view of the sensors file;
* ``fact_readings``: the readings, either a materialized view of the readings
  file (batch) or a streaming table fed from the topic (streaming);
* ``fact_warehouse_temperature``: maximum temperature per location.

Tables are written in that order, and each reads its inputs from the stored
tables, not from the files, so refreshing only some tables leaves the others
untouched and a refreshed table sees its inputs' stored, possibly stale rows
(refresh does not cascade). The SQL forms define the same tables with SQL
statements; the streaming SQL form keeps the aggregate up to date
incrementally from the readings stream instead of recomputing it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from frostline.operators.codec import decode_messages
from frostline.operators.flagship import max_temperature_by_location
from frostline.plans.batch_tables import READER_PROPERTY, append_batches
from frostline.plans.tables import (
    CHECKPOINT_PROPERTY,
    create_table_as,
    current_table,
    materialize,
    qualified,
    run_to_completion,
    set_properties,
    table_exists,
)
from frostline.schema import (
    COMMENT_DIM_SENSORS,
    COMMENT_FACT_READINGS_BATCH,
    COMMENT_FACT_READINGS_STREAM,
    COMMENT_FACT_WAREHOUSE_TEMPERATURE,
    DIM_SENSORS,
    FACT_READINGS,
    FACT_WAREHOUSE_TEMPERATURE,
)
from frostline.sources import topic as topics

ALL_TABLES = (DIM_SENSORS, FACT_READINGS, FACT_WAREHOUSE_TEMPERATURE)

# The aggregate of the SQL forms, over a readings relation r and the registry s.
WAREHOUSE_TEMPERATURE_SQL = """
SELECT s.location, MAX(r.value) AS max_temperature
FROM {readings} r
JOIN {sensors} s ON r.sensor_id = s.sensor_id
WHERE s.sensor_type = 'temperature'
GROUP BY s.location
"""


def _selected(refresh: Iterable[str] | None) -> set[str]:
    chosen = set(ALL_TABLES if refresh is None else refresh)
    unknown = chosen - set(ALL_TABLES)
    if unknown:
        raise ValueError(f"unknown tables to refresh: {sorted(unknown)}")
    return chosen


def _aggregate_from_tables(spark: SparkSession, database: str) -> DataFrame:
    return max_temperature_by_location(
        spark.table(qualified(database, FACT_READINGS)), spark.table(qualified(database, DIM_SENSORS))
    )


def run_batch(
    spark: SparkSession,
    sensors_path: str,
    readings_path: str,
    database: str,
    refresh: Iterable[str] | None = None,
) -> DataFrame:
    """Batch job: load both Parquet inputs and store the three tables; return the aggregate.

    ``refresh`` names the tables to recompute (all by default).
    """
    chosen = _selected(refresh)
    if DIM_SENSORS in chosen:
        materialize(spark.read.parquet(sensors_path), DIM_SENSORS, database, COMMENT_DIM_SENSORS)
    if FACT_READINGS in chosen:
        materialize(spark.read.parquet(readings_path), FACT_READINGS, database, COMMENT_FACT_READINGS_BATCH)
    if FACT_WAREHOUSE_TEMPERATURE in chosen:
        materialize(
            _aggregate_from_tables(spark, database),
            FACT_WAREHOUSE_TEMPERATURE,
            database,
            COMMENT_FACT_WAREHOUSE_TEMPERATURE,
        )
    return spark.table(qualified(database, FACT_WAREHOUSE_TEMPERATURE))


def run_batch_sql(
    spark: SparkSession,
    sensors_path: str,
    readings_path: str,
    database: str,
    refresh: Iterable[str] | None = None,
) -> DataFrame:
    """The batch job with every table defined by a SQL query over Parquet paths."""
    chosen = _selected(refresh)
    if DIM_SENSORS in chosen:
        create_table_as(
            spark, DIM_SENSORS, f"SELECT * FROM parquet.`{sensors_path}`", database, COMMENT_DIM_SENSORS
        )
    if FACT_READINGS in chosen:
        create_table_as(
            spark, FACT_READINGS, f"SELECT * FROM parquet.`{readings_path}`", database, COMMENT_FACT_READINGS_BATCH
        )
    if FACT_WAREHOUSE_TEMPERATURE in chosen:
        store_aggregate_sql(spark, database)
    return spark.table(qualified(database, FACT_WAREHOUSE_TEMPERATURE))


def store_aggregate_sql(spark: SparkSession, database: str) -> DataFrame:
    """Store the per-location aggregate as a table created by a SQL query over the stored tables."""
    query = WAREHOUSE_TEMPERATURE_SQL.format(
        readings=qualified(database, FACT_READINGS), sensors=qualified(database, DIM_SENSORS)
    )
    return create_table_as(spark, FACT_WAREHOUSE_TEMPERATURE, query, database, COMMENT_FACT_WAREHOUSE_TEMPERATURE)


def ingest_readings(
    spark: SparkSession,
    topic: topics.Topic,
    database: str,
    storage: str,
    full_refresh: bool = False,
) -> DataFrame:
    """Append every unread topic message, decoded, to ``fact_readings``; then stop."""
    decoded = decode_messages(topics.read_stream(spark, topic))
    return append_batches(
        decoded, FACT_READINGS, storage, database, COMMENT_FACT_READINGS_STREAM, full_refresh
    )


def run_stream(
    spark: SparkSession,
    sensors_path: str,
    topic: topics.Topic,
    database: str,
    storage: str,
    refresh: Iterable[str] | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Streaming job: reload sensors, ingest the topic, recompute the aggregate over all readings.

    A full refresh empties ``fact_readings`` and its progress together and
    reloads what the topic still retains; the views are recomputed.
    """
    chosen = set(ALL_TABLES) if full_refresh else _selected(refresh)
    if DIM_SENSORS in chosen:
        materialize(spark.read.parquet(sensors_path), DIM_SENSORS, database, COMMENT_DIM_SENSORS)
    if FACT_READINGS in chosen:
        ingest_readings(spark, topic, database, storage, full_refresh)
    if FACT_WAREHOUSE_TEMPERATURE in chosen:
        materialize(
            _aggregate_from_tables(spark, database),
            FACT_WAREHOUSE_TEMPERATURE,
            database,
            COMMENT_FACT_WAREHOUSE_TEMPERATURE,
        )
    return spark.table(qualified(database, FACT_WAREHOUSE_TEMPERATURE))


def _aggregate_checkpoint(spark: SparkSession, target: str, storage: str, full_refresh: bool) -> str:
    if not full_refresh and table_exists(spark, target):
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target}").collect()}
        if CHECKPOINT_PROPERTY in props:
            return props[CHECKPOINT_PROPERTY]
    return f"{storage.rstrip('/')}/checkpoints/{FACT_WAREHOUSE_TEMPERATURE}/{uuid.uuid4().hex[:12]}"


def maintain_aggregate_sql(
    spark: SparkSession, database: str, storage: str, full_refresh: bool = False
) -> DataFrame:
    """Keep ``fact_warehouse_temperature`` up to date from the ``fact_readings`` stream.

    The aggregate is a SQL query over a streaming view of the readings table
    joined to the stored registry. Its state (one maximum per location) lives
    in the query's checkpoint, paired with the table through a table
    property; every micro-batch replaces the stored table with the complete
    current result, which makes a replayed batch harmless. Readings keep the
    location they had when they were absorbed.
    """
    target = qualified(database, FACT_WAREHOUSE_TEMPERATURE)
    checkpoint = _aggregate_checkpoint(spark, target, storage, full_refresh)
    # The readings stream is passed to the SQL text as a DataFrame argument.
    query_text = WAREHOUSE_TEMPERATURE_SQL.format(readings="{readings}", sensors=qualified(database, DIM_SENSORS))
    result = spark.sql(query_text, readings=spark.readStream.table(qualified(database, FACT_READINGS)))

    # The table is paired with the checkpoint before the query starts, so that a run
    # that breaks off at any point is taken up again with the state it had reached.
    paired = {CHECKPOINT_PROPERTY: checkpoint}
    set_properties(spark, qualified(database, FACT_READINGS), {READER_PROPERTY: target})
    if table_exists(spark, target):
        set_properties(spark, target, paired)
    else:
        empty = spark.createDataFrame([], "location string, max_temperature double")
        materialize(empty, FACT_WAREHOUSE_TEMPERATURE, database, COMMENT_FACT_WAREHOUSE_TEMPERATURE, paired)

    def store(batch: DataFrame, batch_id: int) -> None:
        materialize(batch, FACT_WAREHOUSE_TEMPERATURE, database, COMMENT_FACT_WAREHOUSE_TEMPERATURE, paired)

    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return current_table(spark, target)


def run_stream_sql(
    spark: SparkSession,
    sensors_path: str,
    topic: topics.Topic,
    database: str,
    storage: str,
    refresh: Iterable[str] | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Streaming job whose aggregate is a continuously maintained SQL query.

    ``refresh`` names the tables to bring up to date (all by default); the
    others keep their rows.
    """
    chosen = set(ALL_TABLES) if full_refresh else _selected(refresh)
    if DIM_SENSORS in chosen:
        create_table_as(
            spark, DIM_SENSORS, f"SELECT * FROM parquet.`{sensors_path}`", database, COMMENT_DIM_SENSORS
        )
    if FACT_READINGS in chosen:
        ingest_readings(spark, topic, database, storage, full_refresh)
    if FACT_WAREHOUSE_TEMPERATURE in chosen:
        maintain_aggregate_sql(spark, database, storage, full_refresh)
    return spark.table(qualified(database, FACT_WAREHOUSE_TEMPERATURE))
