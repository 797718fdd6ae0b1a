"""The seven activity jobs and the datasets they publish, as batch DataFrames.

Each public function takes a SparkSession and the folder holding the three raw
tables (``presence_log``, ``achievement_log``, ``friend_pages``) and returns a
lazy DataFrame.  The helpers at the top are the shared stages:

  presence_log -> decode -> stale test (+ copy removal) -> incomplete filter
               -> profile join -> enriched -> split -> game / media / app
  enriched -> session pairing -> plausible game sessions -> longest per key
  achievement_log -> decode -> known players -> lateness -> weekly totals
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import games, presence, scores, sessions
from gamepulse.session import scan_chunk_us, stage
from gamepulse.sources import decode, friends, logs


# ---- shared stages -------------------------------------------------------------------------

def friend_list(spark: SparkSession, base: str) -> DataFrame:
    return friends.load_friend_list(logs.read_friend_pages(spark, base))


def profiles(spark: SparkSession, base: str) -> DataFrame:
    return friends.latest_user_profiles(friend_list(spark, base))


def valid_presence(spark: SparkSession, base: str) -> DataFrame:
    """Valid presence messages, redelivered copies still included."""
    return decode.decode_presence(logs.read_presence_log(spark, base))


def scan_input(spark: SparkSession, base: str) -> DataFrame:
    """Valid presence as the stale test reads it.

    The chunked scan reads its input twice (rows, and per-chunk summaries); staging
    the decoded rows as a table lets the second read take four narrow columns
    instead of parsing every payload again.
    """
    valid = valid_presence(spark, base)
    return stage(valid, "valid-presence") if scan_chunk_us(spark) else valid


def enriched(spark: SparkSession, base: str, isolate_unknown: bool = False, keep_userid: bool = False) -> DataFrame:
    return presence.enriched_presence(scan_input(spark, base), profiles(spark, base), isolate_unknown,
                                      chunk_us=scan_chunk_us(spark), keep_userid=keep_userid)


def staged_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Enriched presence as a table, for plans that take both its activity and its sessions."""
    return stage(enriched(spark, base), "enriched")


def split(spark: SparkSession, base: str) -> DataFrame:
    return presence.split_activity(enriched(spark, base)).select(*presence.SPLIT_COLUMNS)


def game_presence(spark: SparkSession, base: str) -> DataFrame:
    return split(spark, base).where(F.col("title_type") == "GAME")


def closed_sessions(spark: SparkSession, base: str, isolate_unknown: bool = False) -> DataFrame:
    """All closed sessions; enriched presence is staged first, as the pairing scan reads it twice."""
    return sessions.pair_sessions(stage(enriched(spark, base, isolate_unknown), "enriched"),
                                  chunk_us=scan_chunk_us(spark))


def valid_achievements(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid achievement messages."""
    return decode.decode_achievements(logs.distinct_messages(logs.read_achievement_log(spark, base)))


# ---- sources ---------------------------------------------------------------------------------

def replay_presence_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every logged presence message once, payload unparsed."""
    return logs.distinct_messages(logs.read_presence_log(spark, base))


def decode_presence(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid presence messages as typed rows."""
    return decode.decode_presence(logs.distinct_messages(logs.read_presence_log(spark, base)))


def presence_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Distinct presence messages that cannot be decoded, with the reason."""
    bad = decode.presence_quarantine(logs.read_presence_log(spark, base))
    return bad.dropDuplicates(logs.MESSAGE_ID)


def decode_achievements(spark: SparkSession, base: str) -> DataFrame:
    return valid_achievements(spark, base)


def achievement_quarantine(spark: SparkSession, base: str) -> DataFrame:
    bad = decode.achievement_quarantine(logs.read_achievement_log(spark, base))
    return bad.dropDuplicates(logs.MESSAGE_ID)


def load_friend_list(spark: SparkSession, base: str) -> DataFrame:
    return friend_list(spark, base)


def latest_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return profiles(spark, base).select(*friends.PROFILE_COLUMNS)


# ---- the seven jobs --------------------------------------------------------------------------

def enrich_presence_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid, in-sequence, complete presence with profiles attached, keyed by gamertag or 'unknown'."""
    return enriched(spark, base)


def enrich_presence_isolated(spark: SparkSession, base: str) -> DataFrame:
    """As enrich_presence_job, but each player missing from the friend list keeps a key of their own."""
    return enriched(spark, base, isolate_unknown=True)


def split_presence_job(spark: SparkSession, base: str) -> DataFrame:
    """Non-offline enriched presence, each row labelled GAME, MEDIA or APP."""
    return split(spark, base)


def titled_game_presence(spark: SparkSession, base: str) -> DataFrame:
    """The strict game branch: game rows that name a title."""
    return presence.titled_only(game_presence(spark, base))


def play_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Closed, plausible (under nine hours) game sessions."""
    return sessions.plausible_game_sessions(closed_sessions(spark, base))


def all_closed_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every closed session before the plausibility and game filters, with its title type."""
    return closed_sessions(spark, base)


def implausible_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The side output of session pairing: sessions of nine hours and more."""
    return sessions.implausible(closed_sessions(spark, base))


def sessions_isolated_unknown(spark: SparkSession, base: str) -> DataFrame:
    """Plausible game sessions with each unlisted player paired on their own."""
    return sessions.plausible_game_sessions(closed_sessions(spark, base, isolate_unknown=True))


def open_sessions_at_end(spark: SparkSession, base: str) -> DataFrame:
    """Per key, the session still open after all input (any title type)."""
    return sessions.open_sessions(enriched(spark, base), chunk_us=scan_chunk_us(spark))


def games_played_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct game titles ever seen per key."""
    return games.count_distinct_games(game_presence(spark, base))


def games_played_strict(spark: SparkSession, base: str) -> DataFrame:
    return games.count_titled_games(game_presence(spark, base))


def game_library(spark: SparkSession, base: str) -> DataFrame:
    return games.game_library(game_presence(spark, base))


def games_played_history(spark: SparkSession, base: str) -> DataFrame:
    return games.games_played_history(game_presence(spark, base), chunk_us=scan_chunk_us(spark))


def known_achievements_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid achievements whose gamertag is exactly one listed on any friend-list page."""
    tags = friends.listed_gamertags(friend_list(spark, base))
    return scores.keep_known_users(valid_achievements(spark, base), tags).select(*decode.ACHIEVEMENT_COLUMNS)


def weekly_gamerscore_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly score per known player, without rows that arrived after their week closed."""
    return scores.weekly_totals(scores.on_time(known_achievements_job(spark, base)))


def longest_session_job(spark: SparkSession, base: str) -> DataFrame:
    """Per key, the whole record of the longest plausible game session."""
    return sessions.longest_session(play_sessions_job(spark, base))


def longest_session_history(spark: SparkSession, base: str) -> DataFrame:
    """Changelog of the longest-session record: the holder after every plausible game session."""
    return sessions.longest_session_history(play_sessions_job(spark, base), chunk_us=scan_chunk_us(spark))


# ---- derived job outputs ---------------------------------------------------------------------

def stale_presence(spark: SparkSession, base: str) -> DataFrame:
    return presence.stale_events(scan_input(spark, base), chunk_us=scan_chunk_us(spark))


def late_achievements(spark: SparkSession, base: str) -> DataFrame:
    known = scores.with_week(known_achievements_job(spark, base))
    timed = scores.with_stream_time(known)
    return (timed.where(F.col("stream_ts") >= F.col("week_end"))
            .select("kafka_partition", "kafka_offset", "record_ts", "gamertag", "gamerscore",
                    "week_start", "week_end", "stream_ts"))


def weekly_score_all_rows(spark: SparkSession, base: str) -> DataFrame:
    return scores.weekly_totals(known_achievements_job(spark, base))


def weekly_score_history(spark: SparkSession, base: str) -> DataFrame:
    return scores.weekly_score_history(scores.on_time(known_achievements_job(spark, base)))
