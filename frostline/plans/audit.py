"""Inspecting stored tables: row counts per table and short previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = "table_name string, row_count bigint"


def stored_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the stored tables of a database (temporary views excluded), in name order."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def audit_tables(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, row_count`` for every stored table of ``database``, ordered by name."""
    names = stored_tables(spark, database)
    if not names:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    counts = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("table_name")


def preview(df: DataFrame, n: int = 2, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` actual rows of ``df``; ordered first when ``order_by`` asks for repeatability."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def print_report(spark: SparkSession, database: str, n: int = 2) -> DataFrame:
    """Show a few whole rows of every stored table; the result has the row counts."""
    for name in stored_tables(spark, database):
        preview(spark.table(f"{database}.{name}"), n).show(truncate=False, vertical=True)
    return audit_tables(spark, database)
