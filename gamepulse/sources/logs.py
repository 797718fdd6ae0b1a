"""Readers for the raw inputs: the presence and achievement message logs and the friend-list pages.

Every reader declares its schema (no inference) and returns the log envelope:
``kafka_partition, kafka_offset, record_ts, record_key, payload``.  A message
delivered twice appears twice here; ``distinct_messages`` removes the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

FRIEND_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PRESENCE_LOG = "presence_log"
ACHIEVEMENT_LOG = "achievement_log"
FRIEND_PAGES = "friend_pages"

MESSAGE_ID = ["kafka_partition", "kafka_offset"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` (a Parquet dataset) under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a message log table, or of its archive by day, from the earliest offset."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(base, name)).select(*LOG_SCHEMA.names)


def read_presence_log(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base, PRESENCE_LOG)


def read_achievement_log(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base, ACHIEVEMENT_LOG)


def read_friend_pages(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(FRIEND_PAGES_SCHEMA).parquet(table_path(base, FRIEND_PAGES))


def stream_log(spark: SparkSession, path: str) -> DataFrame:
    """The same log as a stream, from ``kafka://servers/topic`` or a folder of Parquet files.

    A micro-batch takes all files that are new.

    A producer that adds each partition's messages in offset order, any number of files at a time between
    micro-batches, therefore has them delivered in that order.
    """
    if path.startswith("kafka://"):
        servers, _, topic = path.removeprefix("kafka://").rpartition("/")
        return stream_kafka_log(spark, servers, topic)
    return spark.readStream.schema(LOG_SCHEMA).parquet(path)


def stream_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                     options: dict | None = None) -> DataFrame:
    """The log read from Kafka from the earliest offset, mapped to the same envelope.

    Needs the spark-sql-kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset): redelivered copies are identical, so any copy will do."""
    return log.dropDuplicates(MESSAGE_ID)
