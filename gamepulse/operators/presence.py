"""Presence operators: stale test, incomplete filter, enrichment and the activity split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_HOUR, chunk_of, whole_seconds_between
from gamepulse.functions.titles import APP_TITLE_IDS, MEDIA_TITLE_IDS, OFFLINE_STATES, is_incomplete, \
    is_offline, title_type
from gamepulse.operators.scan import prefix_aggregate, scan_by_load, within_chunk

ARRIVAL_ORDER = ["record_ts", "kafka_partition", "kafka_offset"]

ENRICHED_COLUMNS = ["kafka_partition", "kafka_offset", "record_ts", "event_ts", "key", "gamertag",
                    "real_name", "profile_pic_url", "state", "titleid", "titlename"]
SPLIT_COLUMNS = ENRICHED_COLUMNS + ["title_type"]
UNKNOWN_KEY = "unknown"

# Default chunk for ordered scans over presence: one hour of arrival time.
DEFAULT_CHUNK_US = US_PER_HOUR


def mark_sequence(decoded: DataFrame, chunk_us: int | None = DEFAULT_CHUNK_US) -> DataFrame:
    """Per userid in arrival order, adds ``high_water_ts`` (largest event_ts of earlier rows),
    ``is_copy`` (a redelivery of the previous message) and ``is_stale`` (event_ts strictly
    before the high-water mark).

    Redelivered copies share every column, so they sit next to each other in arrival
    order; flagging them here removes duplicates inside the same sort the running
    maximum needs, instead of a separate shuffle.
    """
    chunk = "_chunk" if chunk_us else None
    df = decoded.withColumn("_chunk", chunk_of(F.col("record_ts"), chunk_us)) if chunk else decoded
    w = within_chunk(["userid"], chunk, ARRIVAL_ORDER)
    prev_id = F.lag(F.struct("kafka_partition", "kafka_offset")).over(w)
    df = df.withColumn("is_copy", F.coalesce(
        prev_id == F.struct("kafka_partition", "kafka_offset"), F.lit(False)))
    df = prefix_aggregate(df, ["userid"], ARRIVAL_ORDER, F.col("event_ts"), "max", "high_water_ts", chunk=chunk)
    df = df.withColumn("is_stale", F.coalesce(F.col("event_ts") < F.col("high_water_ts"), F.lit(False)))
    return df.drop("_chunk") if chunk else df


def in_sequence(decoded: DataFrame, chunk_us: int | None = DEFAULT_CHUNK_US) -> DataFrame:
    """Distinct valid messages that pass the stale test (equal times pass)."""
    marked = mark_sequence(decoded, chunk_us)
    return marked.where(~F.col("is_copy") & ~F.col("is_stale")).drop("is_copy", "is_stale", "high_water_ts")


def stale_events(decoded: DataFrame, chunk_us: int | None = DEFAULT_CHUNK_US) -> DataFrame:
    """Distinct valid messages dropped as out of sequence, with the mark and the lag in whole seconds."""
    marked = scan_by_load(decoded, "userid", chunk_us, mark_sequence)
    return (marked.where(~F.col("is_copy") & F.col("is_stale"))
            .withColumn("lag_s", whole_seconds_between(F.col("event_ts"), F.col("high_water_ts")))
            .select("kafka_partition", "kafka_offset", "record_ts", "userid", "event_ts", "state",
                    "titleid", "titlename", "high_water_ts", "lag_s"))


def drop_incomplete(presence: DataFrame) -> DataFrame:
    """Drops rows whose state is exactly 'Online' and whose title is null; a null state passes."""
    return presence.where(~is_incomplete(F.col("state"), F.col("titleid")))


def enrich(presence: DataFrame, profiles: DataFrame, isolate_unknown: bool = False) -> DataFrame:
    """Left-joins the latest profile on userid and keys each row by gamertag.

    Rows without a profile (or whose profile has no gamertag) share the key
    'unknown', or get 'unknown:<userid>' with ``isolate_unknown``.  The join is
    many-to-one, so no row is added or lost.  Spark picks the join strategy from
    the profile table's measured size (broadcast when small, sort-merge otherwise).
    """
    prof = profiles.select("userid", "gamertag", "real_name", "profile_pic_url")
    return _keyed(presence.join(prof, on="userid", how="left"), isolate_unknown)


def enrich_as_recorded(presence: DataFrame, versions: DataFrame, isolate_unknown: bool = False) -> DataFrame:
    """As ``enrich``, with the profile that was current when a message was recorded.

    ``versions`` has disjoint periods ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for ever) per user,
    so here too no row is added or lost.
    """
    prof = versions.select(F.col("userid").alias("_userid"), "valid_from", "valid_to", "gamertag", "real_name", "profile_pic_url")
    ended = F.coalesce(F.col("record_ts") >= F.col("valid_to"), F.lit(False))
    current = (F.col("userid") == F.col("_userid")) & (F.col("record_ts") >= F.col("valid_from")) & ~ended
    return _keyed(presence.join(prof, current, "left").drop("_userid", "valid_from", "valid_to"), isolate_unknown)


def _keyed(joined: DataFrame, isolate_unknown: bool) -> DataFrame:
    fallback = (F.concat(F.lit(UNKNOWN_KEY + ":"), F.col("userid")) if isolate_unknown
                else F.lit(UNKNOWN_KEY))
    return joined.withColumn("key", F.coalesce(F.col("gamertag"), fallback))


def enriched_presence(decoded: DataFrame, profiles: DataFrame, isolate_unknown: bool = False,
                      chunk_us: int | None = DEFAULT_CHUNK_US, keep_userid: bool = False) -> DataFrame:
    """Valid presence -> stale test -> incomplete filter -> profile join, in that order.

    The published rows drop ``userid``; ``keep_userid`` keeps it for reports about the unknown key.
    """
    kept = drop_incomplete(scan_by_load(decoded, "userid", chunk_us, in_sequence))
    return enrich(kept, profiles, isolate_unknown).select(*ENRICHED_COLUMNS, *(["userid"] if keep_userid else []))


def split_activity(enriched: DataFrame, offline_states=OFFLINE_STATES, app_ids=APP_TITLE_IDS,
                   media_ids=MEDIA_TITLE_IDS) -> DataFrame:
    """Drops offline rows and labels each remaining row GAME, MEDIA or APP (``title_type``)."""
    return (enriched.where(~is_offline(F.col("state"), offline_states))
            .withColumn("title_type", title_type(F.col("titleid"), app_ids, media_ids)))


def activity_outputs(split: DataFrame) -> dict[str, DataFrame]:
    """The three disjoint outputs of the split, by title type."""
    return {t: split.where(F.col("title_type") == t) for t in ("GAME", "MEDIA", "APP")}


def titled_only(game_presence: DataFrame) -> DataFrame:
    """Strict game branch: keeps rows that name a title (an empty string still counts)."""
    return game_presence.where(F.col("titleid").isNotNull())
