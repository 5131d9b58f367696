"""Starting the streaming readings table from a file of past readings.

A topic keeps messages for some days only, so reports over a new streaming
table would begin there. Loading older readings from a file first closes that
gap. File and topic overlap, and readings carry no mark of the way they came, so
the table holds each distinct row once: a row is added only if the table lacks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators.codec import decode_messages
from frostline.plans import warehouse
from frostline.plans.batch_tables import add_rows, append_batches, create_batch_table
from frostline.plans.tables import current_table, qualified, table_exists
from frostline.schema import (
    COMMENT_FACT_READINGS_STREAM,
    DIM_SENSORS,
    FACT_READINGS,
    FACT_WAREHOUSE_TEMPERATURE,
    READING_COLUMNS,
    READING_SCHEMA,
)
from frostline.sources import topic as topics


def rows_not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows that ``stored`` lacks; null equals null and NaN equals NaN. Rows of nulls are left out.

    Equal rows have the same time text, so only stored rows within the range of
    these texts are read and shuffled. Files of a streaming table follow time,
    which lets Spark skip most of them.
    """
    # dropna takes NaN for a null
    readable = F.greatest(*[F.col(c).isNotNull() for c in READING_COLUMNS])
    fresh = rows.select(*READING_COLUMNS).where(readable)
    first, last = fresh.agg(F.min("timestamp"), F.max("timestamp")).first()
    near = F.col("timestamp").isNull()
    if first is not None:
        near = near | F.col("timestamp").between(first, last)
    return fresh.subtract(stored.select(*READING_COLUMNS).where(near))


def load_history(readings: DataFrame, database: str, storage: str) -> DataFrame:
    """Add past readings that the readings table lacks, making it if needed; return the table.

    All rows arrive in one step, so an interrupted load has added nothing and can be repeated.
    """
    spark, target = readings.sparkSession, qualified(database, FACT_READINGS)
    if not table_exists(spark, target):
        create_batch_table(spark, READING_SCHEMA, FACT_READINGS, storage, database, COMMENT_FACT_READINGS_STREAM)
    add_rows(rows_not_stored(readings, current_table(spark, target)), FACT_READINGS, storage, database)
    return current_table(spark, target)


def run_with_history(
    spark: SparkSession,
    sensors_path: str,
    database: str,
    storage: str,
    history: DataFrame | None = None,
    topic: topics.Topic | None = None,
) -> DataFrame:
    """Load past readings, absorb the topic's unread messages, or both; then bring the other tables up to date.

    Returns the readings table, in which every distinct row of both stands once.
    """
    if history is not None:
        load_history(history, database, storage)
    if topic is not None:
        append_batches(
            decode_messages(topics.read_stream(spark, topic)),
            FACT_READINGS,
            storage,
            database,
            COMMENT_FACT_READINGS_STREAM,
            select=rows_not_stored,
        )
    others = [DIM_SENSORS, FACT_WAREHOUSE_TEMPERATURE]
    warehouse.run_stream(spark, sensors_path, topic, database, storage, refresh=others)
    return current_table(spark, qualified(database, FACT_READINGS))
