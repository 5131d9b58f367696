"""Keyed merges into stored tables (upserts), without a transactional table format.

``merge_by_key`` replaces every stored row whose key occurs in the update
batch with the batch's distinct rows for that key, adds rows for new keys and
keeps all other rows unchanged, repeats included. Keys compare exactly; a
null key never matches, so null-keyed batch rows are added. The new content
is computed from the stored table and the batch and written beside it, so
readers see either the old rows or the new ones.

Plan: one anti-join of the stored rows against the batch's keys
(shuffled on the key, or broadcast when Spark measures the key set as small)
and a union with the deduplicated batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans.tables import materialize, qualified, table_comment


def merged_rows(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Current rows whose key is not updated, plus the distinct update rows."""
    updated_keys = updates.select(key).where(F.col(key).isNotNull())
    kept = current.join(updated_keys, key, "left_anti").select(*current.columns)
    return kept.unionByName(updates.select(*current.columns).distinct())


def merge_by_key(
    spark: SparkSession, table: str, updates: DataFrame, key: str, database: str | None = None
) -> DataFrame:
    """Merge ``updates`` into the stored ``table`` by ``key``, in place; return the table."""
    target = qualified(database, table)
    merged = merged_rows(spark.table(target), updates, key)
    return materialize(merged, table, database, table_comment(spark, target))
