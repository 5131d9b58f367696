"""Near-duplicate documents: a prefix-tree join on sets of word sequences.

Each document becomes the set of its word sequences (shingles) as hashes, and
two documents link when their sets overlap enough. All sets are in one global
order, that of the hashes, so they can share a tree in which sets with an equal
beginning follow the same path. The join walks the tree against itself, level
by level. Two nodes carry the overlap of everything that leads to them, which
all sets below them share, and a pair of nodes is dropped as soon as the
lengths that remain can't make up for what is missing.

The tree is spread over tasks by its levels. Sets that link differ in few
elements, so if the order is cut into one more section than elements may
differ, one section at least is equal. Documents without any equal section
can't link and never meet. Of all sets that share a section the lowest is their
meeting place, and most of a set's sections lead to the same few places. Each
place's part of the tree is joined in one task, or block by block if it is
large. Equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import connected_components, map_texts, store, text_slices

#: Odd multipliers that scatter hashes.
SCATTER = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
#: Words whose hashes a task remembers.
REMEMBERED = 100_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = WordHashes()


def scatter(x: np.ndarray, k: int) -> np.ndarray:
    x = x * np.uint64(SCATTER[k])
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Ordered distinct hashes of ``width`` words in a row, or of all words if there are fewer.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = scatter(shingles ^ hashes[k : len(words) - width + 1 + k], 0)
    return np.unique(shingles)


def fingerprint(values: np.ndarray) -> int:
    """A hash of a whole set, as a signed number."""
    if not len(values):
        return 0
    mixed = np.bitwise_xor.reduce(scatter(values, 1)) ^ (scatter(values, 2).sum(dtype=np.uint64) << np.uint64(1))
    return int(mixed.view(np.int64))


def equal_section_keys(values: np.ndarray, least: float) -> np.ndarray:
    """Keys of which two linked sets share one at least.

    Sizes fall into classes by powers of ``least``, so linked sets are in the
    same class or in neighbouring ones; a set has keys for its own and for the
    next class. The largest sets of a class bound how many elements may differ,
    and the order is cut into more sections than that. Only sections with
    elements make keys. If a set has too few of them to be sure of an equal
    one, it gets keys for sections half as long too, and so on; two such sets
    both have the keys of the first cut that serves either.
    """
    keys = []
    own = floor(log(len(values)) / -log(least) + 1e-9)
    for size_class in (own, own + 1):
        differ = floor(2 * least ** -(size_class + 1) * (1 - least) / (1 + least) + 1e-6)
        sections = ceil((differ + 1) * (2 - least))
        while True:
            at = ((values >> np.uint64(32)) * np.uint64(sections)) >> np.uint64(32)
            begins = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            content = np.add.reduceat(scatter(values, 1), begins) ^ np.bitwise_xor.reduceat(scatter(values, 2), begins)
            keys.append(scatter(content ^ (at[begins] * np.uint64(SCATTER[0])) ^ np.uint64(sections), 2))
            if len(begins) > differ or sections > 1 << 31:
                break
            sections *= 2
    return np.concatenate(keys)


def tree_join(sets: list[np.ndarray], least: float, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between different ordered sets; only as many as connect all that belong together.

    ``blocks`` limits the join to pairs from different blocks.
    """
    count = len(sets)
    if count < 2:
        return []
    depth = 2 if count < 16 else 4  # bits of an element that choose its level
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    level = (flat >> np.uint64(64 - depth)).astype(np.int64)
    # a node stands for all sets with the same elements so far; first there is the root
    node, remaining = np.zeros(count, np.int64), sizes.copy()
    left = right = overlap = np.zeros(1, np.int64)
    for k in range(1 << depth):
        here = level == k
        elements, holder = flat[here], owner[here]
        content = np.zeros(count, np.uint64)
        np.add.at(content, holder, scatter(elements, 1))
        order = np.lexsort((content, node))
        new = np.ones(count, bool)
        new[1:] = (node[order][1:] != node[order][:-1]) | (content[order][1:] != content[order][:-1])
        child = np.empty(count, np.int64)
        child[order] = np.cumsum(new) - 1
        first = order[new]
        # a node's children are numbered in a row, so all pairs of children of a pair of nodes can be counted out
        width = np.bincount(node)
        width = np.bincount(node[first], minlength=len(width))
        begin = np.cumsum(width) - width
        pairs = width[left] * width[right]
        nth = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        wide = np.repeat(width[right], pairs)
        overlap = np.repeat(overlap, pairs)
        left, right = np.repeat(begin[left], pairs) + nth // wide, np.repeat(begin[right], pairs) + nth % wide
        kept = left <= right
        left, right, overlap = left[kept], right[kept], overlap[kept]
        stands = np.zeros(count, bool)
        stands[first] = True
        shared = shared_elements(elements[stands[holder]], child[holder[stands[holder]]], len(first))
        overlap = overlap + shared[left, right].astype(np.int64)
        # drop pairs that can't share enough even if all that remains is equal
        remaining = remaining - np.bincount(holder, minlength=count)
        most, smallest = np.maximum.reduceat(remaining[order], np.flatnonzero(new)), np.minimum.reduceat(
            sizes[order], np.flatnonzero(new)
        )
        bound = overlap + np.minimum(most[left], most[right])
        alive = bound * (1 + least) >= least * (smallest[left] + smallest[right]) - 1e-6
        left, right, overlap, node = left[alive], right[alive], overlap[alive], child
        if not len(left):
            return []
    # the sets differ, so each leaf holds one
    leaf = np.argsort(node)
    a, b = leaf[left], leaf[right]
    linked = (a != b) & (overlap >= least * (sizes[a] + sizes[b] - overlap) - 1e-9)
    if blocks is not None:
        linked &= blocks[a] != blocks[b]
    return connecting(count, a[linked].tolist(), b[linked].tolist())


def shared_elements(elements: np.ndarray, holder: np.ndarray, holders: int, columns: int = 4096) -> np.ndarray:
    """How many elements any two holders have in common, as a square table."""
    own = np.bincount(holder, minlength=holders)
    _, at, times = np.unique(elements, return_inverse=True, return_counts=True)
    useful = np.cumsum(times > 1) - 1
    several = times[at] > 1
    at, holder = useful[at[several]], holder[several]
    total = np.zeros((holders, holders), np.float32)
    for begin in range(0, int((times > 1).sum()), columns):
        inside = (at >= begin) & (at < begin + columns)
        has = np.zeros((holders, columns), np.float32)
        has[holder[inside], at[inside] - begin] = 1
        total += has @ has.T
    np.fill_diagonal(total, own)
    return total


def connecting(count: int, left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """The links that join groups not joined by earlier ones; fewer than ``count``."""
    parent = list(range(count))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    kept = []
    for a, b in zip(left, right):
        if (x := root(a)) != (y := root(b)):
            parent[x] = y
            kept.append((a, b))
    return kept


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    least: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = 400,
) -> DataFrame:
    """Rows (id, n_shingles, component_id), one for each row of ``docs``.

    Documents link when the intersection of their sets of ``width`` words in a
    row is ``least`` of the union or more; ``component_id`` is the smallest
    integer id that links lead to, the own one included. Texts that are null or
    have no words link with nothing, and neither do rows without an id. Rows
    that share an id are one document for what they link to.
    """

    if not 0.7 <= least <= 1:
        raise ValueError("near duplicates are found from a likeness of 0.7 on")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
        prints, sizes = pa.array(map(fingerprint, sets), pa.int64()), pa.array(map(len, sets), pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("id"), prints, sizes], ["id", "print", "n_shingles"])

    columns = {"id": F.col(id_column).cast("long"), "text": text_column}
    described = store(map_texts(docs, columns, "text", describe, "id long, print long, n_shingles long"), "sets")
    worded = described.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = store(worded.groupBy("print").agg(F.min("id").alias("first")), "firsts")
    ties = store(section_ties(docs.where(F.col(id_column).isNotNull()), width, least, text_column).distinct(), "ties")
    # both ends of a link are tied to the lowest set that has their common section, if they aren't that set
    own = F.col("b").alias("print"), F.col("b").alias("component")
    members = ties.select(F.col("a").alias("print"), F.col("b").alias("component")).unionByName(ties.select(*own).distinct())
    clusters = store(members.join(firsts, "print").select("first", "print", "component"), "clusters")
    links = cluster_links(docs, clusters, width, least, id_column, text_column, block_sets)

    linked = connected_components(links)
    named = firsts.join(linked, F.col("first") == F.col("node"), "left").select(
        F.col("print").alias("set"), F.coalesce("component", "first").alias("component_id")
    )
    same = (F.col("print") == F.col("set")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    return described.join(named, same, "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def section_ties(docs: DataFrame, width: int, least: float, text_column: str) -> DataFrame:
    """Ties (a, b) between prints of sets with an equal section, each with the lowest such set.

    Keys travel packed, eight bytes each: a task sends every partition one row
    with all its keys there. 48 bits of a key are kept besides the partition;
    two that agree by chance cost a comparison and change no result.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                sets = {fingerprint(v): v for t in some.column("text").to_pylist() if len(v := shingle_set(t, width))}
                if not sets:
                    continue
                keys = [equal_section_keys(v, least) for v in sets.values()]
                prints, owner = np.array(list(sets), np.int64), np.repeat(np.arange(len(sets)), [len(k) for k in keys])
                keys = np.concatenate(keys)
                part, keys = (keys % np.uint64(parts)).astype(np.int32), keys // np.uint64(parts)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                rows = []
                for p in np.flatnonzero(np.diff(ends)):
                    own = order[ends[p] : ends[p + 1]]
                    held, local = np.unique(owner[own], return_inverse=True)
                    low, high = keys[own].astype(np.uint32), (keys[own] >> np.uint64(32)).astype(np.uint16)
                    packed = (low, high, local.astype(np.uint16), prints[held])
                    rows.append({"part": int(p), **{n: x.tobytes() for n, x in zip(names, packed)}})
                yield pa.RecordBatch.from_pylist(rows, schema)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = [], []
        for batch in batches:
            for low, high, owner, held in zip(*(batch.column(n).to_pylist() for n in names)):
                low, high = np.frombuffer(low, np.uint32), np.frombuffer(high, np.uint16)
                keys.append(low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32))
                prints.append(np.frombuffer(held, np.int64)[np.frombuffer(owner, np.uint16)])
        if not keys:
            return
        keys, prints = np.concatenate(keys), np.concatenate(prints)
        order = np.argsort(keys, kind="stable")
        keys, prints = keys[order], prints[order]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(prints, begins), np.diff(np.append(begins, len(keys))))
        tied = np.unique(np.stack([prints, lowest])[:, prints != lowest], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(tied[0]), pa.array(tied[1])], ["a", "b"])

    names = ("low", "high", "owner", "prints")
    schema = pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in names)])
    packed = docs.select(F.col(text_column).alias("text")).mapInArrow(
        pack, "part int, low binary, high binary, owner binary, prints binary"
    )
    return packed.repartitionById(parts, "part").mapInArrow(tie, "a long, b long")


def cluster_links(
    docs: DataFrame, clusters: DataFrame, width: int, least: float, id_column: str, text_column: str, block_sets: int
) -> DataFrame:
    """Links (a, b) within clusters (first, print, component) of sets; texts of clustered documents are read again.

    A cluster is dealt into blocks of about ``block_sets`` sets, and every two
    blocks meet in one task, so no task holds more than two.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    placed = placed.select("first", "print", "component", "block", F.explode(others).alias("meeting"))
    texts = clustered_texts(docs, clusters, id_column, text_column)
    texts = texts.join(placed, F.col("id") == F.col("first"))
    group = ["component", "meeting.low", "meeting.high"]
    dealt = texts.select("id", "text", "print", "block", *group).repartition("component", "low", "high")
    dealt = dealt.sortWithinPartitions("component", "low", "high")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets, blocks, seen = None, [], [], [], set()

        def links() -> pa.RecordBatch:
            apart = None if current[1] == current[2] else np.array(blocks)
            found = tree_join(sets, least, apart)
            ends = [[ids[pair[side]] for pair in found] for side in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

        for batch in batches:
            names = ("id", "text", "print", "block", "component", "low", "high")
            for i, text, wanted, block, *key in zip(*(batch.column(c).to_pylist() for c in names)):
                if key != current:
                    if current:
                        yield links()
                    current, ids, sets, blocks, seen = key, [], [], [], set()
                own = shingle_set(text, width)
                # rows that share an id may have other texts, or the same one again
                if wanted in seen or fingerprint(own) != wanted:
                    continue
                seen.add(wanted)
                ids.append(i)
                sets.append(own)
                blocks.append(block)
        if current:
            yield links()

    return dealt.mapInArrow(join, "a long, b long")


def clustered_texts(docs: DataFrame, clusters: DataFrame, id_column: str, text_column: str, bits: int = 24) -> DataFrame:
    """Texts (id, text) of documents in clusters and few others, so that a join need not shuffle all texts.

    The clustered ids mark bits of a map of fixed size, two megabytes; others
    with a marked bit pass too and are left to the join.
    """
    bit = F.pmod(F.xxhash64("first"), F.lit(1 << bits))
    values = F.array(*(F.lit(1 << k) for k in range(8)))
    chosen = clusters.select(F.floor(bit / 8).cast("int").alias("at"), F.get(values, (bit % 8).cast("int")).alias("bit"))
    rows = chosen.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    marked = np.zeros(1 << bits - 3, np.uint8)
    marked[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    marked = docs.sparkSession.sparkContext.broadcast(marked)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            yield batch.filter(pa.array(marked.value[bit >> 3] >> (bit & 7) & 1 == 1)).drop_columns(["bit"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    texts = texts.withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(1 << bits)))
    return texts.mapInArrow(passing, "id long, text string")
