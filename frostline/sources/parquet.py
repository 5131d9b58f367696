"""Parquet locations: scans from the DataFrame API and from SQL, and guarded writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Write behaviours, named for what happens to existing data at the location.
REPLACE = "overwrite"
IF_ABSENT = "ignore"
APPEND = "append"
FAIL_IF_PRESENT = "errorifexists"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the schema stored in its footers."""
    return spark.read.parquet(path)


def sql_path_scan(spark: SparkSession, path: str) -> DataFrame:
    """Query a Parquet location from SQL without registering a table."""
    return spark.sql(f"SELECT * FROM parquet.`{path}`")


def write_parquet(df: DataFrame, path: str, mode: str = REPLACE) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``REPLACE`` swaps out whatever was there; ``IF_ABSENT`` writes only when
    nothing is there yet and otherwise leaves the data untouched, without an
    error. ``df`` must not read from ``path`` itself when replacing.
    """
    df.write.mode(mode).parquet(path)
