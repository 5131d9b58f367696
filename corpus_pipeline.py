"""Preparing a training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, data_dir) and works on everything its
predecessor kept. All stages but the last return the columns of ``documents``;
their results are written as Parquet and read again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import byte_pairs, lines, mixing, quality, shingle_join
from frostline.llm.batches import free_name, store, table
from frostline.llm.queries import vocabulary

#: Words in a block of the mix.
CONTEXT_WORDS = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the quality model, learned from ``labels``, does not reject."""
    model = quality.learn_quality(docs, table(spark, data_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that ten sources or more carry, which stay in one document only."""
    cleaned = lines.remove_common_lines(docs)
    size = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a key for each row, and the key's name; ids may be missing or repeated."""
    key = free_name(docs, "row_key")
    return store(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences."""
    keyed, key = with_row_keys(docs)
    groups = shingle_join.near_duplicates(keyed, width=5, least=0.8, id_column=key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that the mix by source weight takes; a document taken twice gives two rows.

    Blocks are as long as a training context, so that most documents stay whole.
    """
    keyed, key = with_row_keys(docs)
    _, mix = mixing.mix_sources(keyed, block_words=CONTEXT_WORDS, id_column=key)
    mixed = mixing.mixed_documents(keyed, mix, id_column=key).drop(key)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode_documents(docs, ranks, decoded=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_by_source),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
