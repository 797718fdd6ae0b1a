"""The published wire form: a message key plus a compact JSON value (or raw bytes for counts).

Null fields are left out of the JSON (Spark's default for ``to_json``), field
order follows the struct, instants are ISO-8601 UTC with 'Z' and 0, 3 or 6
fraction digits, durations are whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timefns import iso_instant

_COMPACT = {"ignoreNullFields": "true"}


def enriched_value(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(
        iso_instant(F.col("event_ts")).alias("date"), F.col("gamertag"), F.col("real_name").alias("realName"),
        F.col("profile_pic_url").alias("profilePicUrl"), F.col("state"), F.col("titleid"), F.col("titlename")),
        _COMPACT)


def session_value() -> F.Column:
    return F.to_json(F.struct(
        iso_instant(F.col("start_ts")).alias("startDate"), iso_instant(F.col("end_ts")).alias("endDate"),
        F.col("duration_s").cast("long").alias("duration"), F.col("gamertag"),
        F.col("real_name").alias("realName"), F.col("profile_pic_url").alias("profilePicUrl"),
        F.col("state"), F.col("titleid"), F.col("titlename")), _COMPACT)


def encode_enriched(enriched: DataFrame) -> DataFrame:
    return enriched.select("kafka_partition", "kafka_offset", F.col("key").alias("message_key"),
                           enriched_value(enriched).alias("value"))


def encode_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select("close_partition", "close_offset", F.col("key").alias("message_key"),
                           session_value().alias("value"))


def encode_longest(longest: DataFrame) -> DataFrame:
    return longest.select(F.col("key").alias("message_key"), session_value().alias("value"))


def int32_hex(col: F.Column) -> F.Column:
    """A count as a 32-bit big-endian two's-complement integer in 8 upper-case hex digits."""
    return F.lpad(F.hex(col.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def int32_bytes(col: F.Column) -> F.Column:
    """The same integer as 4 raw bytes, the value of a published count message."""
    return F.unhex(int32_hex(col))


def encode_game_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("key").alias("message_key"), int32_hex(F.col("games_played")).alias("value_hex"))


def encode_weekly_scores(weekly: DataFrame) -> DataFrame:
    value = F.to_json(F.struct(F.col("gamertag").alias("gamer"), F.col("score")), _COMPACT)
    return weekly.select(F.col("gamertag").alias("message_key"), "week_start", value.alias("value"))


def encode_achievements(known: DataFrame) -> DataFrame:
    """Achievements as they were received, less the fields that are unknown; the key is that of the message."""
    fields = ["date", "gamertag", "gamername", "name", "description", "icon", "contentname", "contentimage", "platform",
              "gamerscore", "rarityscore", "raritycategory"]
    return known.select(F.col("record_key").alias("message_key"), F.to_json(F.struct(*fields), _COMPACT).alias("value"))
