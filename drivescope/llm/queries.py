"""The operators with production settings, each over its whole table.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescope.llm import (
    byte_bpe,
    language_id,
    minhash_dedup,
    packing,
    quality,
    ranked_search,
    source_mix,
    substring_dedup,
    toxicity,
    vector_dedup,
    vector_search,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many of them an earlier document has in the same
    passage of 50 words or more, and the SHA-256 of what is kept."""
    found = substring_dedup.remove_repeats(table(spark, sf_dir, "documents"), length=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its four-word shingles, its group of near copies, and if it stays."""
    return minhash_dedup.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=4, percent=80)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the words that a mix of 150 % of all words takes from it."""
    mixed = source_mix.mix_sources(table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per piece of a document: the training sequence that holds it, and where."""
    return packing.pack_sequences(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its language, learned from two thirds of the documents."""
    held_out = _fold(3) == 1
    found = language_id.identify(table(spark, sf_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "clear")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, learned from three quarters of the labels."""
    held_out = _fold(4) == 2
    found = toxicity.score_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its quality from text and metadata, and whether it is good enough to keep."""
    return quality.score_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector: how many of its label it is linked to at a cosine of 0.98, and its group."""
    return vector_dedup.near_duplicate_vectors(table(spark, sf_dir, "embeddings"), least=0.98)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return vector_search.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    items = table(spark, sf_dir, "benchmark").select("item_id", "text")
    return ranked_search.rank_documents(table(spark, sf_dir, "documents"), items, k=10).withColumnRenamed("query_id", "item_id")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many byte-level BPE tokens it has, and the SHA-256 of their ids and of
    the bytes that they decode to.  The vocabulary comes from the folder ``TOKENIZER_DIR``."""
    tokens = byte_bpe.vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    found = byte_bpe.decode(byte_bpe.encode(table(spark, sf_dir, "documents"), tokens), tokens)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(n: int) -> Column:
    """Which of ``n`` parts a document belongs to; a null id belongs to part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))
