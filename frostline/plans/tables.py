"""Table lifecycle: materialized views, streaming tables, refresh and full refresh.

* A **materialized view** stores a batch result; each refresh replaces all of
  its rows. Every version is written to a folder of its own and the table is
  then pointed at it, so the name always resolves to a whole version: a failed
  rebuild changes nothing. The version before stays for reads that began with
  it. Older ones are deleted if the same process wrote them; those of earlier
  processes stay in storage until its owner clears them.
* A **streaming table** appends what a streaming query reads. Its progress
  lives in a checkpoint folder that is recorded in the table's properties, so
  table and checkpoint always travel as a pair: a later run resumes where the
  last one stopped, and a full refresh drops the table and starts a new
  checkpoint together. A run processes everything available and then stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

CHECKPOINT_PROPERTY = "frostline.checkpoint"

#: Version folders that this process wrote, by the versions folder of their table; the last is the newest.
_written: dict[str, list[str]] = {}


def qualified(database: str | None, table: str) -> str:
    """``database.table``, or the bare name when no database is given."""
    return f"{database}.{table}" if database else table


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table as it is now, also if a stream's own session has replaced its rows."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description if table_exists(spark, name) else None


def set_comment(spark: SparkSession, name: str, comment: str | None) -> None:
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS {sql_string(comment)}")


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    if properties:
        pairs = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as it takes it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def new_version(spark: SparkSession, table: str, database: str | None) -> str:
    """A folder for the next version of a table's rows."""
    base = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{base.rstrip('/')}/{table}-versions/{uuid.uuid4().hex}"


def retire_versions(spark: SparkSession, newest: str) -> None:
    """After a table has moved to ``newest``, delete its versions before the previous one that this process wrote."""
    written = _written.setdefault(newest.rsplit("/", 1)[0], [])
    written.append(newest)
    while len(written) > 2:
        files, folder = file_system(spark, written.pop(0))
        files.delete(folder, True)


def materialize(
    df: DataFrame,
    table: str,
    database: str | None = None,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace the stored rows of ``table`` with the batch result ``df``; return the table.

    The previous comment is kept when none is given. Comment and properties are
    set before the rows change. Only a result with other columns than the
    stored ones needs the table to be created anew.
    """
    if df.isStreaming:
        raise ValueError(f"{table}: a materialized view needs a batch query, not a stream")
    spark = df.sparkSession
    target = qualified(database, table)
    folder = new_version(spark, table, database)
    df.write.mode("errorifexists").parquet(folder)
    comment = comment if comment is not None else table_comment(spark, target)

    def columns(schema) -> list[tuple]:
        return [(f.name, f.dataType.simpleString()) for f in schema]

    def create(name: str) -> None:
        spark.catalog.createTable(
            name, path=folder, source="parquet", schema=df.schema, description=comment, **(properties or {})
        )

    if not table_exists(spark, target):
        create(target)
    elif columns(spark.table(target).schema) == columns(df.schema):
        set_comment(spark, target, comment)
        set_properties(spark, target, properties or {})
        spark.sql(f"ALTER TABLE {target} SET LOCATION {sql_string(folder)}")
    else:
        # other columns need a new table, which is there under another name before the old one goes
        fresh = f"{target}_{uuid.uuid4().hex[:8]}"
        create(fresh)
        spark.sql(f"DROP TABLE {target}")
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {target}")
    retire_versions(spark, folder)
    return current_table(spark, target)


def store_split(
    df: DataFrame,
    label: str,
    folder: str,
    tables: dict[str, tuple[str, list[str], str | None]],
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Store the rows of ``df`` in several tables with one pass over ``df``.

    ``label`` is a string column naming, for each row, the part it belongs
    to; ``tables`` maps each part to (table name, columns, comment). The rows
    are written once into ``folder`` (a new location), partitioned by the
    label, and each table is created over its part's folder with its own
    columns. A part without rows still gets an empty table.
    """
    if df.isStreaming:
        raise ValueError("a split store needs a batch query, not a stream")
    spark = df.sparkSession
    df.write.mode("errorifexists").partitionBy(label).parquet(folder)
    stored = {}
    for part, (table, columns, comment) in tables.items():
        path = f"{folder.rstrip('/')}/{label}={part}"
        schema = df.select(*columns).schema
        # Appending no rows creates the part's folder when the part had none.
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
        name = qualified(database, table)
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        set_comment(spark, name, comment)
        stored[part] = spark.table(name)
    return stored


def create_table_as(
    spark: SparkSession, table: str, query: str, database: str | None = None, comment: str | None = None
) -> DataFrame:
    """Store the result of a SQL ``SELECT`` as a table, replacing it on a rerun."""
    return materialize(spark.sql(query), table, database, comment)


def checkpoint_of(spark: SparkSession, name: str) -> str | None:
    """The checkpoint folder paired with a streaming table, if the table exists."""
    if not table_exists(spark, name):
        return None
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return props.get(CHECKPOINT_PROPERTY)


def _new_checkpoint(storage: str, table: str) -> str:
    return f"{storage.rstrip('/')}/checkpoints/{table}/{uuid.uuid4().hex[:12]}"


def prepare_streaming_table(
    df: DataFrame,
    table: str,
    storage: str,
    database: str | None = None,
    comment: str | None = None,
    full_refresh: bool = False,
) -> tuple[str, str]:
    """Create the streaming table and its checkpoint if needed; return (table, checkpoint).

    A full refresh drops the table and pairs the new table with a new
    checkpoint, so the source is read again from its earliest retained record.
    """
    if not df.isStreaming:
        raise ValueError(f"{table}: a streaming table needs a streaming query, not a batch one")
    spark = df.sparkSession
    target = qualified(database, table)
    if full_refresh:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
    checkpoint = checkpoint_of(spark, target)
    if table_exists(spark, target) and checkpoint is None:
        raise ValueError(f"{target} exists without a paired checkpoint; refresh it in full")
    if checkpoint is None:
        checkpoint = _new_checkpoint(storage, table)
        spark.catalog.createTable(target, source="parquet", schema=df.schema)
        set_properties(spark, target, {CHECKPOINT_PROPERTY: checkpoint})
    set_comment(spark, target, comment)
    return target, checkpoint


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def append_stream(
    df: DataFrame,
    table: str,
    storage: str,
    database: str | None = None,
    comment: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Append every available record of a streaming query to a table, then stop.

    Exactly-once: the file sink commits each micro-batch in its own log under
    the table folder, and the source offsets in the paired checkpoint.
    """
    target, checkpoint = prepare_streaming_table(df, table, storage, database, comment, full_refresh)
    query = (
        df.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(target)
    )
    run_to_completion(query)
    return df.sparkSession.table(target)
