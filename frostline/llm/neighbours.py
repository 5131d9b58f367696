"""Approximate nearest neighbours by a neighbour graph.

Each vector keeps links to the nearest others found so far. A first graph comes
from small blocks of vectors that lie on the same side of random planes. Then
joins bring together, at each vector, those that link to it and those it links
to; whoever meets there may turn out to be nearer than the present links, since
a neighbour's neighbour is likely a neighbour. That repeats until links hardly
change. A search starts at the query's own links and always goes on from the
nearest vectors not yet visited, until no nearer one turns up.

Links and search use unit vectors in single precision, which still tells apart
the members of a group of near copies; results are scored anew in double
precision from the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.batches import store

#: Most vectors in a block of the first graph.
BLOCK = 512
#: How far a score in single precision may be from the true one.
ROUNDING = 1e-5


def unit_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, same, unit) of usable vectors; ``same`` is equal for equal vectors, ``unit`` packs the direction.

    Vectors that are null, zero, hold a null or a value that is not finite, or
    are not as long as most are, take no part.
    """
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).dropna()
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n"))
    usual = lengths.first()
    size = usual["n"] if usual else 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.array(batch.column("vector").flatten().to_numpy(zero_copy_only=False), np.float64)
            values = flat.reshape(batch.num_rows, size)
            norms = np.sqrt((values * values).sum(axis=1))
            good = np.flatnonzero(np.isfinite(norms) & (norms > 0))
            unit = (values[good] / norms[good, None]).astype(np.float32)
            columns = [
                batch.column("id").take(pa.array(good)),
                pa.array([v.tobytes() for v in values[good] + 0.0], pa.binary()),
                pa.array([u.tobytes() for u in unit], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "same", "unit"])

    packed = vectors.where(F.size("vector") == size).mapInArrow(pack, "id long, same binary, unit binary")
    return packed.withColumn("same", F.sha2("same", 256)) if size else packed.withColumn("same", F.lit("")).limit(0)


def unpack(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float32).reshape(len(units), -1)


def nearest(links: DataFrame, count: int) -> DataFrame:
    """The ``count`` best links (a, b, score) of each ``a``; repeated links count once."""
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    best = links.groupBy("a", "b").agg(F.max("score").alias("score")).withColumn("nth", F.row_number().over(order))
    return best.where(F.col("nth") <= count).drop("nth")


def best_pairs(ids: np.ndarray, units: np.ndarray, count: int, least: np.ndarray | None = None) -> tuple:
    """For each of some vectors, the nearest ``count`` of the others, if nearer than ``least``."""
    scores = units @ units.T
    np.fill_diagonal(scores, -2)
    count = min(count, len(ids) - 1)
    if count < 1:
        return ids[:0], ids[:0], scores[0, :0]
    top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    near = np.take_along_axis(scores, top, 1)
    kept = near > (least[:, None] if least is not None else -2)
    return np.repeat(ids, count)[kept.ravel()], ids[top][kept], near[kept]


def grouped(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], most: int) -> Iterator[dict[str, list]]:
    """Runs of rows with equal keys, ``most`` rows at a time."""
    run, current = None, None
    for batch in batches:
        names = batch.schema.names
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            key = row[: len(keys)]
            if key != current or len(run["id"]) == most:
                if run:
                    yield run
                run, current = {n: [] for n in names}, key
            for name, value in zip(names, row):
                run[name].append(value)
    if run:
        yield run


def pair_batches(found: Iterator[tuple], keep: int) -> Iterator[pa.RecordBatch]:
    """Links as batches; each is thinned to the best ``keep`` of every vector before it leaves the task."""

    def packed(parts: list[tuple]) -> pa.RecordBatch:
        a, b, score = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((b, -score, a))
        a, b, score = a[order], b[order], score[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        a, b, score = a[new], b[new], score[new]
        begins = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else np.zeros(0, int)
        nth = np.arange(len(a)) - np.repeat(begins, np.diff(np.append(begins, len(a))))
        a, b, score = a[nth < keep], b[nth < keep], score[nth < keep]
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(score.astype(np.float32))], ["a", "b", "score"])

    parts, size = [], 0
    for part in found:
        parts.append(part)
        size += len(part[0])
        if size > 2_000_000:
            yield packed(parts)
            parts, size = [], 0
    if parts:
        yield packed(parts)


LINK = "a long, b long, score float"


def dealt_cells(points: DataFrame, count: int, trees: int, seed: int) -> DataFrame:
    """Rows (cell, place, id, unit), in order within each task: vectors on the same side of random planes share a cell.

    A group of near copies falls into one cell, so cells are dealt out by ranges
    of place, and a large one is spread over many tasks.
    """
    bits = max(0, int(np.log2(max(1, count / BLOCK))) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = unpack(batch.column("unit").to_pylist())
            for tree in range(trees):
                planes = np.random.default_rng((seed, tree)).standard_normal((units.shape[1], bits + 1))
                sides = units @ planes
                cell = (sides[:, :bits] > 0) @ (1 << np.arange(bits)) + (tree << bits)
                columns = [pa.array(cell.astype(np.int64)), pa.array(sides[:, bits].astype(np.float64))]
                yield pa.RecordBatch.from_arrays(
                    [columns[0], columns[1], batch.column("id"), batch.column("unit")], ["cell", "place", "id", "unit"]
                )

    placed = points.mapInArrow(place, "cell long, place double, id long, unit binary")
    return placed.repartitionByRange("cell", "place").sortWithinPartitions("cell", "place")


def first_graph(points: DataFrame, count: int, links: int, trees: int, seed: int) -> DataFrame:
    """Links within blocks of vectors that random planes leave together."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = grouped(batches, ("cell",), BLOCK)
        return pair_batches((best_pairs(np.array(b["id"]), unpack(b["unit"]), links) for b in blocks), links)

    return nearest(dealt_cells(points, count, trees, seed).mapInArrow(link, LINK), links)


def improved(graph: DataFrame, points: DataFrame, links: int, nth: int) -> DataFrame:
    """One round: all that link to a vector or from it meet there, and keep whom they find nearer."""
    back = Window.partitionBy("middle").orderBy(F.xxhash64("id", F.lit(nth)))
    to = graph.select(F.col("b").alias("middle"), F.col("a").alias("id")).withColumn("n", F.row_number().over(back))
    to = to.where(F.col("n") <= links).drop("n")  # another draw each round, so hubs get to meet everyone
    meeting = graph.select(F.col("a").alias("middle"), F.col("b").alias("id")).unionByName(to).distinct()
    worst = graph.groupBy(F.col("a").alias("id")).agg(
        F.when(F.count("*") < links, F.lit(-2.0)).otherwise(F.min("score")).cast("float").alias("least")
    )
    known = points.join(worst, "id", "left").select("id", "unit", F.coalesce("least", F.lit(-2.0)).alias("least"))
    met = meeting.join(known, "id").select("middle", "id", "unit", "least")
    met = met.repartition("middle").sortWithinPartitions("middle")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = grouped(batches, ("middle",), 4 * links)
        found = (best_pairs(np.array(g["id"]), unpack(g["unit"]), links // 2, np.array(g["least"])) for g in groups)
        return pair_batches(found, links)

    return nearest(graph.unionByName(met.mapInArrow(link, LINK)), links)


def neighbour_graph(
    points: DataFrame, links: int = 32, trees: int = 4, least_gain: float = 0.01, seed: int = 11
) -> DataFrame:
    """Links (a, b, score) from each of ``points`` (id, unit) to its nearest found.

    Rounds go on until one raises the mean score by less than ``least_gain``.
    """
    graph = store(first_graph(points, points.count(), links, trees, seed), "graph")
    mean, nth = -2.0, 0
    while True:
        now = graph.agg(F.coalesce(F.avg("score"), F.lit(0.0))).first()[0]
        if now - mean < least_gain:
            return graph
        mean, nth = now, nth + 1
        graph = store(improved(graph, points, links, nth), "graph")


def scored(pairs: DataFrame) -> DataFrame:
    """Links (a, b, score) from pairs (a, b, one, other) with both unit vectors."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (unpack(batch.column(c).to_pylist()) for c in ("one", "other"))
                columns = [batch.column("a"), batch.column("b"), pa.array((one * other).sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "score"])

    return pairs.select("a", "b", "one", "other").mapInArrow(score, LINK)


def search(graph: DataFrame, points: DataFrame, queries: DataFrame, width: int = 48, beam: int = 160) -> DataFrame:
    """Links (a, b, score) from each of ``queries`` (id), which are points themselves, to the nearest found.

    Each step goes on from the nearest ``width`` that a query has not gone on
    from yet, among the nearest ``beam`` it knows, and a query ends when it has
    gone on from all of those.
    """
    either = store(
        graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "either"
    ).withColumnsRenamed({"a": "from", "b": "to"})
    units = points.select(F.col("id").alias("a"), F.col("unit").alias("one"))
    others = points.select(F.col("id").alias("b"), F.col("unit").alias("other"))
    known = graph.join(queries.select(F.col("id").alias("a")), "a", "left_semi").withColumn("used", F.lit(False))
    known = store(known, "known")
    active = queries.select(F.col("id").alias("a"))
    by_score = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    while True:
        fresh = known.join(active, "a", "left_semi").where("not used")
        going = fresh.withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= width).select("a", "b")
        reached = going.join(either, F.col("b") == F.col("from")).select("a", F.col("to").alias("b")).where("a != b")
        new = reached.distinct().join(known.select("a", "b"), ["a", "b"], "left_anti")
        new = scored(new.join(units, "a").join(others, "b")).withColumn("used", F.lit(False))
        gone = going.withColumn("gone", F.lit(True))
        old = known.join(gone, ["a", "b"], "left").select(
            "a", "b", "score", (F.col("used") | F.col("gone").isNotNull()).alias("used")
        )
        merged = old.unionByName(new).withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= beam)
        known = store(merged.drop("nth"), "known")
        active = known.where("not used").select("a").distinct()
        if active.isEmpty():
            return known.drop("used")


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    count: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    links: int = 32,
) -> DataFrame:
    """The ``count`` nearest other vectors found for each row where ``queries`` holds, by cosine.

    Rows (query_id, rank, vec_id, score): rank from 1, nearest first and equal
    scores by id. Every other usable row is a candidate; see :func:`unit_vectors`
    for which are usable. Equal vectors are one point of the graph. Rows without
    an id take no part; rows that share an id count as that id's first vector.
    """
    usable = store(unit_vectors(vectors, id_column, vector_column), "units")
    firsts = store(usable.groupBy("same").agg(F.min("id").alias("first")), "firsts")
    placed = store(usable.join(firsts, "same").select("id", "first", "unit"), "placed")
    points = store(placed.where("id = first").select("id", "unit").dropDuplicates(["id"]), "points")
    graph = neighbour_graph(points, links)

    asked = vectors.where(queries).select(F.col(id_column).cast("long").alias("query_id"))
    asked = asked.join(placed.select("id", "first"), F.col("query_id") == F.col("id")).select("query_id", "first")
    asked = store(asked.distinct(), "asked")
    found = search(graph, points, asked.select(F.col("first").alias("id")).distinct())
    itself = asked.select(F.col("first").alias("a"), F.col("first").alias("b"), F.lit(1.0).cast("float").alias("score"))
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    # all that may be among the nearest once they are scored in double precision
    last = F.min(F.when(F.col("nth") <= count, F.col("score"))).over(Window.partitionBy("a"))
    found = found.withColumn("nth", F.row_number().over(order)).withColumn("last", last)
    found = found.where(F.col("score") >= F.col("last") - ROUNDING).drop("nth", "last")
    found = found.unionByName(itself.distinct()).select("a", "b")

    # of equal vectors, only the lowest ids can be among the nearest
    lowest = Window.partitionBy("first").orderBy("id")
    members = placed.select("first", "id").distinct().withColumn("nth", F.row_number().over(lowest))
    members = members.where(F.col("nth") <= count + 1).select(F.col("first").alias("b"), F.col("id").alias("vec_id"))
    pairs = asked.join(found, F.col("first") == F.col("a")).join(members, "b").where("query_id != vec_id")
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    given = given.dropDuplicates(["id"])
    pairs = pairs.select("query_id", "vec_id").join(
        given.select(F.col("id").alias("query_id"), F.col("v").alias("one")), "query_id"
    )
    pairs = pairs.join(given.select(F.col("id").alias("vec_id"), F.col("v").alias("other")), "vec_id")
    result = cosines(pairs.select("query_id", "vec_id", "one", "other"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    result = result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return result.select("query_id", "rank", "vec_id", "score")


def cosines(pairs: DataFrame) -> DataFrame:
    """Rows (query_id, vec_id, score) in double precision."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.array(batch.column(c).to_pylist(), np.float64) for c in ("one", "other"))
                norms = np.sqrt((one * one).sum(axis=1)) * np.sqrt((other * other).sum(axis=1))
                columns = [batch.column("query_id"), batch.column("vec_id"), pa.array((one * other).sum(axis=1) / norms)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(score, "query_id long, vec_id long, score double")
