"""Publishing messages to topics, and writing events and tables.

A topic is a folder of (message_key, value, record_ts) rows, or one of Kafka when its root is ``kafka://servers``,
which needs the spark-sql-kafka connector.  Folders get each message exactly once; after a failure Kafka may get
the messages of the last micro-batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KAFKA = "kafka://"


def _messages(df: DataFrame) -> DataFrame:
    time = F.col("record_ts") if "record_ts" in df.columns else F.lit(None)
    return df.select(F.col("message_key").cast("string"), F.col("value").cast("binary").alias("value"), time.cast("timestamp").alias("record_ts"))


def _kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("message_key").alias("key"), "value")


def publish_batch(df: DataFrame, root: str, topic: str, batch_id: int) -> None:
    """Adds the messages of one micro-batch to a topic; in a folder they replace those of an earlier attempt."""
    if root.startswith(KAFKA):
        (_kafka(_messages(df)).write.format("kafka").option("kafka.bootstrap.servers", root.removeprefix(KAFKA))
         .option("topic", topic).save())
    else:
        _messages(df).write.mode("overwrite").parquet(f"{root}/{topic}/batch_id={batch_id}")


def publish_stream(df: DataFrame, root: str, topic: str, checkpoint: str, trigger: dict):
    """Starts a stream that adds its messages to a topic."""
    if root.startswith(KAFKA):
        writer = (_kafka(_messages(df)).writeStream.format("kafka").option("kafka.bootstrap.servers", root.removeprefix(KAFKA))
                  .option("topic", topic))
    else:
        writer = _messages(df).writeStream.format("parquet").option("path", f"{root}/{topic}")
    return writer.option("checkpointLocation", checkpoint).outputMode("append").queryName(f"topic-{topic}").trigger(**trigger).start()
