"""The text operators applied to the tables of a data folder, with production parameters.

Each function takes (spark, data_dir) and returns one row for each document or
query, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import byte_pairs, fingerprints, language, lines, mixing, neighbours, pages, personal_data, quality, shingle_join, token_counts
from frostline.llm.batches import table


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id. False for null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the four fifths that are not held out."""
    docs = table(spark, data_dir, "documents")
    known = language.learn_languages(docs.where(~held_out(5, 0)))
    found = language.identify_languages(docs, known)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.learn_quality(docs, table(spark, data_dir, "labels").where(~held_out(4, 2)))
    return quality.score_quality(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024."""
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def documents_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    places, mix = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixing.words_taken(places, mix)


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode_documents(table(spark, data_dir, "documents"), ranks, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint against those of an edited text and of the next document."""
    return fingerprints.fingerprint_with_successors(table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and where the spans lie."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    kinds = {kind: kind for kind in personal_data.FORMATS}
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(personal_data.span_text(**kinds), 256).alias("base_sha256"),
        personal_data.span_text(**kinds, other="other").alias("spans"),
    )


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that ten sites or more carry."""
    cleaned = lines.remove_common_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by nine tenths of three-word sequences."""
    return shingle_join.near_duplicates(table(spark, data_dir, "documents"), width=3, least=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without markup, menus, adverts and the like."""
    return pages.extract_main_text(table(spark, data_dir, "pages"))
