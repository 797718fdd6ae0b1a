"""Distinct games per player key: the count, the library of titles, and the count's changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_HOUR, chunk_of, micros
from gamepulse.operators.scan import prefix_aggregate

ARRIVAL_ORDER = ["record_ts", "kafka_partition", "kafka_offset"]


def _title(df: DataFrame) -> DataFrame:
    return df.withColumn("_title", F.coalesce(F.col("titleid"), F.lit("")))


def count_distinct_games(game_presence: DataFrame) -> DataFrame:
    """Per key, the number of distinct titleids ever seen (a null title counts as '').

    Distinct (key, title) pairs first, reduced map-side, then a count per key, so a
    hot key or a hot title never gathers its raw rows in one task.
    """
    pairs = _title(game_presence).select("key", "_title").distinct()
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("games_played"))


def count_titled_games(game_presence: DataFrame) -> DataFrame:
    """Strict count: distinct non-null titleids per key; keys with no titled row are absent."""
    pairs = game_presence.where(F.col("titleid").isNotNull()).select("key", "titleid").distinct()
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("games_played"))


def _arrival_rank():
    return F.struct(micros(F.col("record_ts")), F.col("kafka_partition"), F.col("kafka_offset"))


def game_library(game_presence: DataFrame) -> DataFrame:
    """One row per (key, title): the name of its first row, plus the profile of the key's last row."""
    df = _title(game_presence)
    titles = (df.groupBy("key", "_title")
              .agg(F.min_by(F.struct("titlename"), _arrival_rank()).alias("_first"))
              .select("key", F.col("_title").alias("titleid"), F.col("_first.titlename").alias("titlename")))
    profile = (df.groupBy("key")
               .agg(F.max_by(F.struct("gamertag", "real_name"), _arrival_rank()).alias("_last"))
               .select("key", F.col("_last.gamertag").alias("gamertag"), F.col("_last.real_name").alias("real_name")))
    return titles.join(profile, on="key", how="inner")


def first_sightings(game_presence: DataFrame) -> DataFrame:
    """The arrival position, time and title name of the first row of each (key, title)."""
    return (_title(game_presence).groupBy("key", "_title")
            .agg(F.min(F.struct("record_ts", "kafka_partition", "kafka_offset", "event_ts", "titlename")).alias("_f"))
            .select("key", F.col("_title").alias("titleid"),
                    F.col("_f.record_ts").alias("record_ts"), F.col("_f.kafka_partition").alias("kafka_partition"),
                    F.col("_f.kafka_offset").alias("kafka_offset"), F.col("_f.event_ts").alias("event_ts"),
                    F.col("_f.titlename").alias("titlename")))


def games_played_history(game_presence: DataFrame, chunk_us: int | None = US_PER_HOUR) -> DataFrame:
    """After every game row, the key's distinct-title count so far in arrival order.

    A row adds one when it is the first of its (key, title); the count is a running
    sum of those flags, computed with the chunked prefix scan.
    """
    df = _title(game_presence)
    firsts = first_sightings(game_presence).select(
        "key", "kafka_partition", "kafka_offset", F.lit(1).alias("_new"))
    flagged = df.join(firsts, on=["key", "kafka_partition", "kafka_offset"], how="left")
    chunk = "_chunk" if chunk_us else None
    if chunk:
        flagged = flagged.withColumn("_chunk", chunk_of(F.col("record_ts"), chunk_us))
    counted = prefix_aggregate(flagged, ["key"], ARRIVAL_ORDER, F.coalesce(F.col("_new"), F.lit(0)).cast("long"),
                               "sum", "games_played", inclusive=True, chunk=chunk)
    return counted.select("kafka_partition", "kafka_offset", "record_ts", "key",
                          F.col("_title").alias("titleid"), "games_played")
