"""The list of a job's stored tables, kept in its storage folder.

Spark's own catalog ends with the session unless a metastore database stands
behind it. A job that is run by separate commands instead writes down, after
each, where its tables are; the next command creates them again over the same
files. Lists are numbered and never changed, and the latest whole one counts.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from frostline.plans.audit import stored_tables
from frostline.plans.batch_tables import table_folder
from frostline.plans.tables import file_system, qualified, set_properties, table_comment

LIST_SCHEMA = "name string, folder string, columns string, comment string, properties map<string, string>"
#: Table properties with this beginning are a job's own.
OWN = "frostline."


def _lists(spark: SparkSession, storage: str) -> list[str]:
    """Paths of all whole lists, oldest first."""
    root = f"{storage.rstrip('/')}/table-lists"
    files, folder = file_system(spark, root)
    if not files.exists(folder):
        return []
    paths = [f"{root}/{status.getPath().getName()}" for status in files.listStatus(folder)]
    return sorted(p for p in paths if files.exists(file_system(spark, f"{p}/_SUCCESS")[1]))


def save_tables(spark: SparkSession, database: str, storage: str) -> None:
    """Write down the stored tables of a database."""
    rows = []
    for name in stored_tables(spark, database):
        table = qualified(database, name)
        properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key.startswith(OWN)}
        columns = spark.table(table).schema.json()
        rows.append((name, table_folder(spark, table), columns, table_comment(spark, table), properties))
    earlier = _lists(spark, storage)
    number = int(earlier[-1].rsplit("/", 1)[1]) + 1 if earlier else 0
    path = f"{storage.rstrip('/')}/table-lists/{number:08}"
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.json(path)


def restore_tables(spark: SparkSession, database: str, storage: str) -> None:
    """Create the tables of the latest list that the database doesn't have, over their files."""
    lists = _lists(spark, storage)
    known = set(stored_tables(spark, database))
    for row in spark.read.schema(LIST_SCHEMA).json(lists[-1]).collect() if lists else []:
        if row.name in known:
            continue
        table = qualified(database, row.name)
        schema = T.StructType.fromJson(json.loads(row.columns))
        spark.catalog.createTable(
            table, path=row.folder, source="parquet", schema=schema, description=row.comment, recursiveFileLookup="true"
        )
        set_properties(spark, table, row.properties or {})
