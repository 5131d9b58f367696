"""Removal of boilerplate lines: lines that many different sites carry.

How many sites carry a line is first estimated with one small HyperLogLog
sketch for each line. Sketches merge, so a line on every page costs a task no
more than a rare one. Only lines whose estimate is near the threshold have
their sites counted exactly. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import store

#: Sketch size as a power of two, and how far an estimate may be off (three standard errors).
SKETCH_BITS = 8
ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def common_lines(
    docs: DataFrame,
    least_sites: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Lines on ``least_sites`` different sites or more: (line, keeper).

    ``line`` is the line's hash and ``keeper`` the lowest id of a document that
    has it. Blank lines don't count; a null site is no site.
    """
    line = F.explode(split_lines(F.col(text_column))).alias("words")
    lines = (
        docs.select(F.col(id_column).alias("id"), F.col(site_column).cast("string").alias("site"), line)
        .where("trim(words) != ''")
        .select("id", "site", F.xxhash64("words").alias("line"))
    )
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("id").alias("keeper")
    )
    spread = store(spread.where(F.col("sites") >= least_sites * (1 - ERROR)), "spread")
    sure = F.col("sites") >= least_sites * (1 + ERROR)
    near = spread.where(~sure)
    counted = lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("exact"))
    near = near.join(counted.where(F.col("exact") >= least_sites), "line")
    return store(spread.where(sure).select("line", "keeper").unionByName(near.select("line", "keeper")), "common")


def remove_common_lines(
    docs: DataFrame,
    least_sites: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """The rows of ``docs`` without boilerplate lines, and how many lines each lost in ``lines_removed``.

    A line on ``least_sites`` sites or more stays only in the document with the
    lowest id of those that have it, so no line vanishes from the corpus. Texts
    without such lines, null and empty ones included, stay as they are. Rows
    without an id keep all their lines. A column ``lines_removed`` of ``docs``
    is replaced.
    """
    common = common_lines(docs, least_sites, id_column, text_column, site_column)
    hashes = F.transform(split_lines(F.col(text_column)), lambda line: F.xxhash64(line))
    held = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("holder"), F.explode(hashes).alias("line")
    )
    surplus = (
        held.join(common, "line")
        .where("holder != keeper")
        .groupBy("holder")
        .agg(F.collect_set("line").alias("surplus_lines"))
    )
    docs = docs.drop("lines_removed")
    columns = [F.col(f"docs.`{c}`") for c in docs.columns]
    joined = docs.alias("docs").join(
        surplus.alias("surplus"), F.col(f"docs.`{id_column}`") == F.col("surplus.holder"), "left"
    )
    text = F.col(f"docs.`{text_column}`")
    lines = split_lines(text)
    kept = F.filter(lines, lambda line: ~F.array_contains("surplus.surplus_lines", F.xxhash64(line)))
    cleaned = F.when(F.col("surplus.holder").isNull(), text).otherwise(F.array_join(kept, "\n")).alias(text_column)
    removed = F.when(F.col("surplus.holder").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept))
    columns[docs.columns.index(text_column)] = cleaned
    return joined.select(*columns, removed.cast("long").alias("lines_removed"))
