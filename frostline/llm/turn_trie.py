"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

Every distinct sequence of first turns is a node. The trie is built by halving
depths. Sequences are cut at half their depth and each cut prefix gets a name.
The upper trie holds every distinct upper half once, and below each name hangs a
lower trie; all of them are cut again in the same step, until single turns
remain. So a trie of a thousand turns takes ten steps, and copies of a
conversation, or of a beginning, are one row from the first step that compares
them whole.

Sums over subtrees go back the same way. A node at an odd multiple of some
power of two knows, as the cut above them, all nodes within that distance
below it; the totals of the tries cut at its end are grafted onto it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import store

#: Ids whose text one row holds while a node's ids are put in order.
IDS_A_ROW = 10_000


def name_of(above: Column, turns: Column) -> Column:
    """Name of the prefix that continues a named one by some turns."""
    return F.unhex(F.sha2(F.concat(above, F.array_join(F.transform(turns, lambda t: F.hex(t["digest"])), "")), 256))


def sequences(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """One row (id, turns) for each conversation; a turn is a digest of role and text and the text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))
    chosen = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(turn_column).alias("turn"),
        F.struct(digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("content"),
    )
    grouped = chosen.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "content"))).alias("turns"))
    return grouped.select("id", F.transform("turns", lambda t: t["content"]).alias("turns"))


def prefix_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Nodes (id, depth, parent, n_convs, n_children, n_leaves, saved, ends_sha256) of the trie of conversations.

    A node is a distinct sequence of first turns, told apart by role and text;
    ``depth`` is their number, 0 for the root. ``id`` is the smallest
    conversation that starts with it, ``parent`` that of the node above, and
    ``n_convs`` counts them. ``n_leaves`` counts nodes without children in the
    subtree, the node itself included. ``saved`` is how many characters of text
    the subtree's nodes spare if each is kept once. ``ends_sha256`` is a digest
    of the ids of conversations that end there.

    Turns follow ``turn_column``, null first, then role and text digests. Null
    roles and texts count as empty. Rows without a conversation id are left out.
    ``members`` may list ids of further conversations, which have no turns if
    ``turns`` has none for them. A conversation's turns are one row, like a
    text; nothing else is gathered. Without any conversation there is no node.
    """
    convs = sequences(turns, id_column, turn_column, role_column, text_column)
    if members is not None:
        listed = members.select(F.col(id_column).cast("long").alias("id")).where("id IS NOT NULL").distinct()
        convs = listed.join(convs, "id", "full").withColumn(
            "turns", F.coalesce("turns", F.array().cast(convs.schema["turns"].dataType))
        )
    convs = store(convs, "conversations")
    deepest = convs.agg(F.max(F.size("turns"))).first()[0] or 0
    steps = max(deepest - 1, 0).bit_length()
    root = F.unhex(F.sha2(F.lit(""), 256))

    # a whole conversation is named along the cuts that lead to its end
    size = F.size("turns")
    halves = F.array(*(F.lit(1 << k) for k in range(steps, -1, -1)))
    end = F.aggregate(
        halves,
        root,
        lambda name, half: F.when(
            size.bitwiseAND(half) > 0, name_of(name, F.slice("turns", size - size % (2 * half) + 1, half))
        ).otherwise(name),
    )
    convs = store(convs.select("id", "turns", end.alias("end")), "ends")

    uncut = {"above": root, "n": F.lit(1).cast("long"), "start": F.lit(0), "cuts": F.array().cast("array<binary>")}
    parts = merge_equal(convs.where(size > 0).withColumns(uncut))
    for k in range(steps - 1, -1, -1):
        parts = store(merge_equal(cut_in_half(parts, 1 << k)), "halves")
    nodes = parts.select(
        F.col("end").alias("name"),
        "above",
        (F.col("start") + 1).alias("depth"),
        "id",
        "n",
        ((F.col("n") - 1) * F.col("turns")[0]["chars"]).alias("saved"),
        "cuts",
    )
    top = convs.groupBy().agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n > 0")
    top = top.withColumns({"name": root, "depth": F.lit(0), "saved": F.lit(0).cast("long")})
    nodes = nodes.unionByName(top, allowMissingColumns=True)
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = store(nodes, "nodes")
    totals = graft_totals(nodes, steps, root)
    parents = nodes.select(F.col("name").alias("above"), F.col("id").alias("parent"))
    ends = end_digests(convs)
    return (
        nodes.select("name", "above", "depth", "id", "n", "n_children")
        .join(totals, "name")
        .join(ends, "name", "left")
        .join(parents, "above", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("depth").cast("long").alias("depth"),
            "parent",
            F.col("n").alias("n_convs"),
            "n_children",
            "n_leaves",
            "saved",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def merge_equal(parts: DataFrame) -> DataFrame:
    """Parts with the same end are the same sequence from the root on; they become one row."""
    same = {c: F.any_value(c).alias(c) for c in ("above", "turns", "start", "cuts")}
    return parts.groupBy("end").agg(F.min("id").alias("id"), F.sum("n").alias("n"), *same.values())


def cut_in_half(parts: DataFrame, half: int) -> DataFrame:
    """Cut parts of up to twice ``half`` turns; the upper and, if there is one, the lower piece of each."""
    longer = F.size("turns") > half
    cut = parts.withColumn("cut", F.when(longer, name_of(F.col("above"), F.slice("turns", 1, half))))
    upper = F.struct(
        F.col("above").alias("above"),
        F.coalesce("cut", "end").alias("end"),
        F.slice("turns", 1, half).alias("turns"),
        F.col("start").alias("start"),
    )
    lower = F.struct(
        F.col("cut").alias("above"),
        F.col("end").alias("end"),
        F.slice("turns", half + 1, half).alias("turns"),
        (F.col("start") + half).alias("start"),
    )
    pieces = F.explode(F.when(longer, F.array(upper, lower)).otherwise(F.array(upper)))
    return cut.select("id", "n", "cuts", pieces.alias("piece")).select(
        "id", "n", "piece.*", F.array_append("cuts", F.col("piece.above")).alias("cuts")
    )


def graft_totals(nodes: DataFrame, steps: int, root: Column) -> DataFrame:
    """Rows (name, saved, n_leaves): sums over the subtree of each node; those of the root are over all nodes."""
    leaf = (F.col("n_children") == 0).cast("long")
    totals = nodes.select("name", "depth", "cuts", "saved", leaf.alias("n_leaves"))
    whole = totals.agg(F.sum("saved").alias("saved"), F.sum("n_leaves").alias("n_leaves"))
    whole = whole.where("saved IS NOT NULL").select(root.alias("name"), "saved", "n_leaves")
    for k in range(steps - 1, -1, -1):
        # nodes that hang below a cut at an odd multiple of 2^k, as far as the next cut, whose totals are whole
        below = totals.where(F.expr(f"depth > 0 AND (depth - 1) DIV {1 << k} % 2 = 1"))
        sums = below.groupBy(F.col("cuts")[steps - 1 - k].alias("name")).agg(
            F.sum("saved").alias("more_saved"), F.sum("n_leaves").alias("more_leaves")
        )
        totals = totals.join(sums, "name", "left").select(
            "name",
            "depth",
            "cuts",
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        )
        totals = store(totals, "totals")
    return totals.where("depth > 0").select("name", "saved", "n_leaves").unionByName(whole)


def end_digests(convs: DataFrame) -> DataFrame:
    """Rows (name, ends_sha256): a digest of the ordered ids of conversations that end at a node.

    Ids are joined in ranges first, so that one task can pass a node's ranges
    through its digest in order, however many there are, and hold one at a time.
    """
    ranges = convs.groupBy(F.col("end").alias("name"), F.floor(F.col("id") / IDS_A_ROW).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None

        def ended() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"name": [current], "ends_sha256": [running.hexdigest()]})

        for batch in batches:
            for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if name == current:
                    running.update(b",")
                else:
                    if running:
                        yield ended()
                    current, running = name, hashlib.sha256()
                running.update(ids.encode())
        if running:
            yield ended()

    ordered = ranges.repartition("name").sortWithinPartitions("name", "range")
    return ordered.select("name", "ids").mapInArrow(digest, "name binary, ends_sha256 string")
