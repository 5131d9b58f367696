"""Mixing sources to target weights.

The words of each source are packed end to end into blocks of fixed length. The
mix is a list of slots, each holding one block. A source gets as many slots as
its target asks for; they fall into output shards at random, so the counts of a
shard are multinomial draws while each source's total stays exact. Slot numbers
pass through a pseudorandom permutation of the source's block numbers, a new one
each time the source is used up, and the blocks are joined by number.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.batches import free_name, map_texts, store

WORD = r"[^\x20\x09-\x0D]+"
#: Slots that one row stands for before they are spread over the tasks.
SLOTS_A_ROW = 20_000


def word_count(text: Column) -> Column:
    """Words of a text, as runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffled(number: Column, count: Column, *keys: Column, passes: int = 24) -> Column:
    """Where a pseudorandom permutation of the numbers below ``count`` puts ``number``; ``keys`` choose it.

    Swap-or-not shuffle: each pass pairs every number with another, and a hash
    that both share decides whether they change places. Nothing is multiplied,
    so counts up to 2**62 are safe, and no task needs the other numbers.
    """

    def change(at: Column, nth: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(nth, *keys), count) - at, count)
        swap = F.xxhash64(nth, F.greatest(at, other), *keys) % 2 == 0
        return F.when(swap, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(passes)), number, change)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of sources: (source_no, source, source_size, target) from (source, source_size).

    ``share`` times all words are divided by weight. A source's target stops at
    ``most`` times its size and the rest goes to the others by weight. Sorted by
    size against weight, the sources that stop come first, so running sums find
    where they end. This table has one row for each source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(ordered) - 1)
    listed = F.array(*map(F.lit, map(float, weights)))
    numbered = numbered.withColumn("weight", listed[F.col("source_no") % len(weights)])
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rated = numbered.withColumn(
        "rate",
        (share * F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / F.sum("weight").over(after),
    ).withColumn("room", most * F.col("source_size") / F.col("weight"))
    # the first source with room for its share sets the rate for itself and all after it
    rate = F.min(F.when(F.col("rate") <= F.col("room"), F.struct("room", "source_no", "rate"))).over(whole)["rate"]
    target = F.least(most * F.col("source_size"), F.coalesce(rate, F.lit(float("inf"))) * F.col("weight"))
    return rated.select("source_no", "source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 64,
    shard_slots: int = 16_384,
    lanes: int = 256,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Mix documents; returns their places and the mix.

    Places: (row, id, source_no, source_size, target, size, begin), one row for
    each row of ``docs``, numbered by ``row``; ``begin`` is where its words start
    in its source's blocks. Mix: (row, id, shard, slot, round, first_word, words), one row for each part of
    a document in a slot; ``round`` counts earlier uses of the same block.

    Sources take ``weights`` in turn, in the order of their names, null last.
    Running sums are taken within ``lanes`` parts of each source, so a source
    with a third of all documents is spread out. Null and empty texts have no
    words and are never taken. Rows with the same id or none are places of their
    own, which ``row`` tells apart.
    """
    sized = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
    )
    # rows without an id are spread by size
    lane = F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("size")), F.lit(seed)), F.lit(lanes))
    sized = sized.withColumn("lane", lane)
    sized = store(sized, "sizes")
    by_lane = sized.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    targets = source_targets(
        by_lane.groupBy("source").agg(F.sum("lane_size").alias("source_size")), weights, share, float(most)
    )
    targets = store(
        targets.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        # whole slots whose words come nearest to the target, but never none of a source that has one
        .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))))
        .withColumn("slots", F.greatest(F.col("slots").cast("long"), (F.col("target") > 0).cast("long")))
        .withColumn("slots", F.least("slots", most * F.col("blocks"))),
        "targets",
    )
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_lane.select("source", "lane", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0)).alias("start"))
    named = targets.select("source_no", F.col("source").alias("name"), "source_size", "target")
    starts = store(
        starts.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        "lanes",
    ).withColumnsRenamed({"source": "lane_source", "lane": "lane_no"})
    within = Window.partitionBy("source", "lane").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    places = (
        sized.withColumn("upto", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("lane_source")) & (F.col("lane") == F.col("lane_no")))
        .select(
            "id", "source_no", "source_size", "target", "size", (F.col("start") + F.col("upto") - F.col("size")).alias("begin")
        )
    )
    places = store(places.select(F.monotonically_increasing_id().alias("row"), "*"), "places")

    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    parts = places.where("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
    start = F.greatest("begin", F.col("block") * block_words)
    parts = parts.select(
        "row",
        "id",
        "source_no",
        "block",
        (start - F.col("begin")).alias("first_word"),
        (F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words) - start).alias("words"),
    )

    total = targets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    shards = max(1, -(-total // shard_slots))
    rows = F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_A_ROW))
    # with a number given, Spark doesn't merge these tasks, whose few rows become very many
    tasks = max(1, min(-(-total // SLOTS_A_ROW), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    slots = (
        targets.where("slots > 0")
        .select("source_no", "slots", "blocks", F.explode(rows).alias("row"))
        .repartition(tasks, "source_no", "row")
        .withColumn("low", F.col("row") * SLOTS_A_ROW)
        .withColumn("high", F.least("slots", F.col("low") + SLOTS_A_ROW) - 1)
        .select("source_no", "blocks", F.explode(F.sequence("low", "high")).alias("number"))
    )
    round_no = F.floor(F.col("number") / F.col("blocks")).cast("int")
    slots = slots.select(
        "source_no",
        shuffled(F.pmod("number", "blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), round_no).alias("block"),
        round_no.alias("round"),
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "number"), F.lit(shards)).alias("shard"),
        F.concat_ws(":", "source_no", "number").alias("slot"),
    )
    # made from a small table, the slots would be taken for small and broadcast, but they grow with the texts
    mix = parts.join(slots.hint("merge"), ["source_no", "block"])
    return places, mix.select("row", "id", "shard", "slot", "round", "first_word", "words")


def words_taken(places: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Rows (id, size, source_size, target, taken) for each document; ``taken`` counts repeats."""
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return places.join(taken, "row", "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents as the mix takes them: one row for each unbroken run of words that a round takes.

    A row has the columns of ``docs`` and the words of its run, as they stand in
    the text. Runs that don't touch are never joined, since what stood between
    them is missing. A document taken whole keeps its text as it is. The id must
    be there and differ for each row; where it may not, mix by a row key.
    """
    taken, listed = free_name(docs, "taken_id"), free_name(docs, "taken_runs")
    runs = mix.groupBy("id", "round").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias(listed))
    runs = runs.select(F.col("id").alias(taken), listed)
    joined = docs.join(runs, docs[id_column] == runs[taken]).drop(taken)
    word, names = regex.compile(WORD), docs.columns

    def cut(text: str, runs: list[dict]) -> list[str]:
        spans = [m.span() for m in word.finditer(text)]
        joined: list[list[int]] = []
        for run in runs:
            first, end = run["first_word"], run["first_word"] + run["words"]
            if joined and joined[-1][1] == first:
                joined[-1][1] = end
            else:
                joined.append([first, end])
        if joined == [[0, len(spans)]]:
            return [text]
        return [text[spans[a][0] : spans[b - 1][1]] for a, b in joined]

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, runs = (batch.column(c).to_pylist() for c in (text_column, listed))
        parts = [cut(text, taken) for text, taken in zip(texts, runs)]
        rows = pa.array([row for row, own in enumerate(parts) for _ in own], pa.int64())
        columns = [rows if c == text_column else batch.column(c).take(rows) for c in names]
        columns[names.index(text_column)] = pa.array([part for own in parts for part in own], pa.string())
        return pa.RecordBatch.from_arrays(columns, names)

    return map_texts(joined, {c: c for c in [*names, listed]}, text_column, each, docs.schema)
