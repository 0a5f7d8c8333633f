"""From a table of raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder
of the other tables.  ``run`` stores every stage's result in the session's shared
folder, so a later stage starts from files, also after executors are lost.

Every stage takes any rows: null and empty texts count as texts without words and end up in
no sequence, repeated rows as near copies of which one stays, and an empty table gives an
empty table.  Columns other than those of documents are left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescope.llm import minhash_dedup, packing, quality, source_mix, substring_dedup
from drivescope.llm.tables import once_each, stored

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.good_documents(docs.select(DOCUMENT), labels)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares its five-word shingles."""
    others = minhash_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return once_each(docs.select(DOCUMENT).join(others, "doc_id", "left_anti").select(DOCUMENT), ["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop what had nothing else."""
    cut = substring_dedup.remove_repeats(docs, carry=("lang", "source"), own_spacing=True)
    text = F.col("kept_text")
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        "doc_id", text.alias("text"), "carried.lang", "carried.source", F.length(text).cast("long").alias("n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return source_mix.take_mix(docs.select(DOCUMENT))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every word in a training sequence of one of the permitted lengths.

    One row per sequence with its text; ``pieces`` names the documents in it."""
    return packing.training_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("substring removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
