"""Each operator applied to its whole table, with production settings."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import chunk_bpe, embedding_links, exact_dedup, jaccard_join, language_id, packing, personal_data, \
    suffix_dedup, toxicity, warc, whitening
from gamepulse.llm.tokenizer import vocabulary_path
from gamepulse.session import shared_dir

ARCHIVE_DATE = "2025-01-01T00:00:00Z"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"), vocabulary_path(), 1024)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them."""
    def digests(ids: np.ndarray, text: str) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return chunk_bpe.summarise_encoding(_table(spark, base, "documents"), vocabulary_path(), digests,
                                        "n_tokens long, ids_sha256 string, decoded_sha256 string")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for each document of equal text up to white space."""
    return exact_dedup.mark_copies(_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes every page to web archives, reads all records back and digests what they hold."""
    folder = shared_dir(spark, "warc")
    index = warc.write_archives(_table(spark, base, "pages"), folder, ARCHIVE_DATE)
    records = warc.read_records(index, folder)
    stored = F.col("record_type") == "response"
    return records.select(
        F.col("id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every embedding among those of its label, from a cosine of 0.93."""
    return embedding_links.link_vectors(_table(spark, base, "embeddings"), 0.93)


def scored_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a quarter of the ids."""
    docs = _table(spark, base, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxicity.fit_toxicity(docs, _table(spark, base, "labels").where(~held_out))
    return model.score(docs, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and digest of the strict spans, and all spans."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    counts = [F.size(personal_data.of_kind(F.col("strict_spans"), kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.span_list(F.col("strict_spans")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Component of every document among those that share three quarters of their word shingles."""
    return jaccard_join.join_similar(_table(spark, base, "documents"), 75)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that stand earlier."""
    left = suffix_dedup.drop_repeats(_table(spark, base, "documents"), 100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 16 whitened components of every embedding, which is first rounded down to 64ths.

    The 64ths are counted from a million below zero.  ``deviation`` is the squared distance to the mean
    times the square of the number of different vectors; null where a long can't hold it.
    """
    def steps(c):
        return F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000))

    rows = (_table(spark, base, "embeddings").where(whitening.usable(F.col("embedding").cast("array<double>")))
            .select("vec_id", F.transform("embedding", steps).alias("steps")))
    fitted = whitening.fit_whitening(rows, "steps", 16)
    if fitted is None:
        return rows.select("vec_id", F.lit(1).alias("component"), *[F.lit(0).cast("long").alias(c) for c in ("n", "deviation")],
                           *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")]).limit(0)

    def square(x, centre):
        apart = F.try_subtract(F.try_multiply(x - centre["near"], F.lit(fitted.count)), centre["sum"])
        return F.try_multiply(apart, apart)

    centre = F.array(*[F.struct(F.lit(int(near)).cast("long").alias("near"), F.lit(int(total)).cast("long").alias("sum"))
                       for near, total in zip(fitted.centre, fitted.offsets)])
    deviation = F.aggregate(F.zip_with("steps", centre, square), F.lit(0).cast("long"), F.try_add)
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained])
    # a vector that is not whitened has no components to list
    return (fitted.transform(rows, "steps").select("vec_id", deviation.alias("deviation"), "whitened")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned without a quarter of the ids."""
    docs = _table(spark, base, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.fit_languages(docs.where(~held_out), "doc_id", "text", "lang")
    return model.predict(docs.select("doc_id", "text", held_out.alias("held_out")), "text").select(
        "doc_id", "held_out", "lang_pred", "score")
