"""Streaming tables whose small files can be merged.

Every micro-batch is one folder inside the table's folder. It is written
elsewhere and moved in whole, so it is there entirely or not at all, and a
micro-batch that is repeated after a failure finds its folder and adds nothing.

Merging writes all rows to a new table folder, whose name says up to which
micro-batch it goes, and then points the table there. That one step changes the
rows' place and what later micro-batches need to know. Until then, and if
merging fails, the table is as it was; reads that began before keep their files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.plans.tables import (
    CHECKPOINT_PROPERTY,
    checkpoint_of,
    current_table,
    file_system,
    new_version,
    qualified,
    retire_versions,
    run_to_completion,
    set_comment,
    set_properties,
    sql_string,
    table_exists,
)

#: Names the table that a stream over this one keeps up to date.
READER_PROPERTY = "frostline.read_by"
FILE_BYTES = 128 * 1024 * 1024


def table_folder(spark: SparkSession, name: str) -> str:
    """Where a stored table's files are."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return described["data_type"].rstrip("/")


def merged_up_to(folder: str) -> int:
    """The last micro-batch whose rows a table folder was made with; -1 for none."""
    found = re.search(r"-upto-(\d+)$", folder)
    return int(found[1]) if found else -1


def _move_in(batch: DataFrame, staging: str, folder: str, name: str) -> None:
    """Write rows to a new staging folder and move it into the table's folder in one step."""
    spark = batch.sparkSession
    batch.write.mode("errorifexists").parquet(staging)
    files, source = file_system(spark, staging)
    _, target = file_system(spark, f"{folder}/{name}")
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"could not move {staging} to {target}")


def create_batch_table(
    spark: SparkSession, schema: StructType, table: str, storage: str, database: str | None, comment: str | None
) -> str:
    """Create an empty table that micro-batches can be appended to; return its new checkpoint folder."""
    target, root = qualified(database, table), storage.rstrip("/")
    checkpoint = f"{root}/checkpoints/{table}/{uuid.uuid4().hex[:12]}"
    folder = new_version(spark, table, database)
    _move_in(spark.createDataFrame([], schema), f"{root}/staging/{uuid.uuid4().hex}", folder, "start")
    spark.catalog.createTable(
        target, path=folder, source="parquet", schema=schema, description=comment, recursiveFileLookup="true"
    )
    set_properties(spark, target, {CHECKPOINT_PROPERTY: checkpoint})
    return checkpoint


def add_rows(rows: DataFrame, table: str, storage: str, database: str | None = None) -> None:
    """Add batch rows to a table filled by :func:`append_batches`, all in one step."""
    folder = table_folder(rows.sparkSession, qualified(database, table))
    number = uuid.uuid4().hex
    _move_in(rows, f"{storage.rstrip('/')}/staging/{number}", folder, f"added-{number}")


def append_batches(
    df: DataFrame,
    table: str,
    storage: str,
    database: str | None = None,
    comment: str | None = None,
    full_refresh: bool = False,
    select: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append every available record of a streaming query to a table that can be merged, then stop.

    A full refresh starts a new table with a new checkpoint. ``select`` picks the
    rows to append, given those of a micro-batch and the table so far.
    """
    if not df.isStreaming:
        raise ValueError(f"{table}: a streaming table needs a streaming query, not a batch one")
    spark = df.sparkSession
    target, root = qualified(database, table), storage.rstrip("/")
    if full_refresh:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
    checkpoint = checkpoint_of(spark, target)
    if table_exists(spark, target) and checkpoint is None:
        raise ValueError(f"{target} exists without a paired checkpoint; refresh it in full")
    if checkpoint is None:
        checkpoint = create_batch_table(spark, df.schema, table, storage, database, comment)
    set_comment(spark, target, comment)

    def append(batch: DataFrame, number: int) -> None:
        folder = table_folder(batch.sparkSession, target)
        files, place = file_system(spark, f"{folder}/batch-{number}")
        if number > merged_up_to(folder) and not files.exists(place):
            rows = select(batch, current_table(batch.sparkSession, target)) if select else batch
            _move_in(rows, f"{root}/staging/{uuid.uuid4().hex}", folder, f"batch-{number}")

    query = (
        df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()
    )
    run_to_completion(query)
    return current_table(spark, target)


def last_batch(spark: SparkSession, folder: str) -> int:
    """The last micro-batch whose rows a table folder holds; -1 for none."""
    files, place = file_system(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return max([merged_up_to(folder), *(int(n[6:]) for n in names if n.startswith("batch-"))])


def next_folder(spark: SparkSession, table: str, database: str | None = None) -> str:
    """A new folder for all rows of a stored table, whose name keeps what later micro-batches need to know.

    A table that another stream reads is refused, since that stream would take
    its old rows in new files for new ones.
    """
    target = qualified(database, table)
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target}").collect()}
    if READER_PROPERTY in properties:
        raise ValueError(f"{target} is read as a stream by {properties[READER_PROPERTY]}")
    last = last_batch(spark, table_folder(spark, target))
    return new_version(spark, table, database) + (f"-upto-{last}" if last >= 0 else "")


def point_at(spark: SparkSession, name: str, folder: str) -> None:
    """Give a stored table the rows of another folder, in one step."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(folder)}")
    retire_versions(spark, folder)


def merge_files(spark: SparkSession, table: str, database: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of a table filled by :func:`append_batches`; return the table.

    It keeps its rows, repeats included, its comment and its progress, in files
    of about ``file_bytes``. Run it while nothing is being appended. A table that
    another stream reads is refused, since that stream would take merged files
    for new ones.
    """
    target = qualified(database, table)
    merged = next_folder(spark, table, database)
    if merged_up_to(merged) < 0:  # nothing was ever appended
        return current_table(spark, target)
    files, place = file_system(spark, table_folder(spark, target))
    wanted = max(1, -(-files.getContentSummary(place).getLength() // file_bytes))
    # without a shuffle: each task reads neighbouring small files and writes one
    current_table(spark, target).coalesce(wanted).write.mode("errorifexists").parquet(f"{merged}/merged")
    point_at(spark, target, merged)
    return current_table(spark, target)
