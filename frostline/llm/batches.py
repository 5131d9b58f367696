"""Shared pieces of the text operators: Arrow batches in and out of tasks, stored
intermediate tables, and connected components by joins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import storage_root

#: Bytes of text that one vectorized step holds at a time. Arrow batches are
#: counted in rows, so a batch of very long documents is worked on in slices.
SLICE_BYTES = 8_000_000


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared storage folder and read it back.

    This cuts the lineage: if executors are lost later, only the reads of the
    written files are repeated. Files stay until the storage folder is cleaned.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/frostline-text/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text stays near ``SLICE_BYTES``; a longer row stands alone."""
    if batch.nbytes <= SLICE_BYTES:
        if batch.num_rows:
            yield batch
        return
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if row > start and size + (length or 0) > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length or 0
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    columns: dict[str, str | Column],
    text: str,
    each: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``each`` to slices of the chosen columns; only these reach Python.

    ``columns`` names the columns given to ``each`` and where they come from, so
    other columns of ``docs`` never matter, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                yield each(part)

    chosen = [(F.col(f"`{c}`") if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return docs.select(*chosen).mapInArrow(run, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Alternates linking every larger neighbour to the smallest
    node seen (large star) and the smaller ones likewise (small star), which
    turns each component into a star in a number of passes that grows with the
    logarithm of its size. Minima combine before the shuffle and no node's
    neighbours are gathered in one task. Null ends are ignored.
    """
    links = store(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # stored, so that the join below is free to split a node with very many links
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        lowest = store(lowest, "lowest")
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = store(large.distinct(), "links")
        lowest = store(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).unionByName(
            joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        links = store(small.distinct(), "links")
        seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
