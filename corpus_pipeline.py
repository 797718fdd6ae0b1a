"""Turns raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import exact_dedup, jaccard_join, packing, personal_data, toxicity
from gamepulse.llm.tokenizer import vocabulary_path
from gamepulse.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; all, where the labels are too few to learn from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    if model.trees is None:
        return docs
    # scored under a name of its own, so that a column "score" of the documents stays
    rows = docs.select("*", F.struct("*").alias("_row"))
    return model.score(rows, keep=["_row"]).where(F.col("score") < toxicity.THRESHOLD).select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares three quarters of its word shingles.

    Documents are told apart by id and text, so those that share an id are judged one by one.
    """
    rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64("doc_id", "text").alias("_id"), F.col("text").alias("_text"))
    groups = jaccard_join.join_similar(rows, id_col="_id", text_col="_text")
    return rows.join(groups.where("_id != component_id").select("_id"), "_id", "left_anti").select("_doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs, personal_data.fit_spans(docs))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary_path(), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_similar),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents under ``base``; each is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), shared_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
