"""Players over time: their activity feed, their profiles and names, and the moving league table.

Every function takes (spark, base folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_DAY, chunk_of, utc_day
from gamepulse.operators import games, presence, ranking, sessions
from gamepulse.operators.scan import prefix_aggregate
from gamepulse.plans import jobs
from gamepulse.session import scan_chunk_us, stage
from gamepulse.sources import friends

# Kinds of feed items, in the order in which items of one instant are listed.
FEED_KINDS = ("new_game", "session", "record", "achievement")


def _feed_items(rows: DataFrame, kind: str, key: str, ts: str, name: str, amount, source: tuple[str, str]) -> DataFrame:
    return rows.select(F.col(key).alias("key"), F.col(ts).alias("item_ts"), F.lit(FEED_KINDS.index(kind)).alias("_kind"),
                       F.col(name).alias("name"), amount.cast("long").alias("amount"),
                       F.col(source[0]).alias("source_partition"), F.col(source[1]).alias("source_offset"))


def player_feed(spark: SparkSession, base: str) -> DataFrame:
    """One feed per listed player, in time order: games tried first, sessions, longest-session records, achievements.

    A session is a record when it is longer than all that its key closed before.  Positions are running counts
    over days of a feed, so one very active player is spread over tasks.
    """
    chunk_us = scan_chunk_us(spark)
    enriched = stage(jobs.enriched(spark, base).where(F.col("key") != presence.UNKNOWN_KEY), "listed-presence")
    tried = games.first_sightings(presence.split_activity(enriched).where(F.col("title_type") == "GAME"))
    played = stage(sessions.plausible_game_sessions(sessions.pair_sessions(enriched, chunk_us=chunk_us)), "listed-sessions")
    chunk = "_chunk" if chunk_us else None
    chunked = played.withColumn("_chunk", chunk_of(F.col("close_record_ts"), chunk_us)) if chunk else played
    before = prefix_aggregate(chunked, ["key"], sessions.CLOSE_ORDER, F.col("duration_s"), "max", "_longest", chunk=chunk)
    records = before.where(F.col("_longest").isNull() | (F.col("duration_s") > F.col("_longest")))
    known = jobs.known_achievements_job(spark, base).where(F.col("gamertag") != presence.UNKNOWN_KEY)

    message, closing = ("kafka_partition", "kafka_offset"), ("close_partition", "close_offset")
    items = (_feed_items(tried, "new_game", "key", "event_ts", "titlename", F.lit(None), message)
             .unionByName(_feed_items(played, "session", "key", "end_ts", "titlename", F.col("duration_s"), closing))
             .unionByName(_feed_items(records, "record", "key", "end_ts", "titlename", F.col("duration_s"), closing))
             .unionByName(_feed_items(known, "achievement", "gamertag", "record_ts", "name", F.col("gamerscore"), message)))
    items = stage(items.withColumn("_day", chunk_of(F.col("item_ts"), US_PER_DAY)), "feed-items")
    order = ["item_ts", "_kind", "source_partition", "source_offset"]
    placed = prefix_aggregate(items, ["key"], order, F.lit(1).cast("long"), "sum", "position", inclusive=True, chunk="_day")
    kind = F.element_at(F.array(*[F.lit(k) for k in FEED_KINDS]), F.col("_kind") + 1)
    return placed.select("key", "position", "item_ts", kind.alias("kind"), "name", "amount", "source_partition", "source_offset")


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each user's profile with the time it became and ceased to be current.

    Of one fetch the last listing of a user counts, so the windows see one row per user and fetch.
    """
    return friends.with_periods(friends.changed_profiles(friends.last_of_each_fetch(jobs.friend_list(spark, base))))


def score_across_renames(spark: SparkSession, base: str) -> DataFrame:
    """Achievement score per person, with what was earned under earlier gamertags.

    A gamertag belongs to the user who was listed under it last; tags without a user are totalled under a null userid.
    """
    listed = jobs.friend_list(spark, base).where(F.col("gamertag").isNotNull() & F.col("userid").isNotNull())
    owners = listed.groupBy("gamertag").agg(F.max_by("userid", F.struct("fetched_at", "page_id", "position")).alias("userid"))
    per_tag = jobs.known_achievements_job(spark, base).groupBy("gamertag").agg(
        F.count(F.lit(1)).alias("achievements"), F.sum(F.col("gamerscore").cast("long")).alias("score"))
    people = (per_tag.join(owners, "gamertag", "left").groupBy("userid")
              .agg(F.count(F.lit(1)).alias("tags"), F.sum("achievements").alias("achievements"), F.sum("score").alias("score")))
    current = friends.latest_user_profiles(jobs.friend_list(spark, base)).select("userid", "gamertag")
    return people.join(current, "userid", "left").select("userid", "gamertag", "tags", "achievements", "score")


LEAGUE_DAYS = 7


def last_seven_days_league(spark: SparkSession, base: str) -> DataFrame:
    """Known players ranked each UTC day by the score of that day and the six before; ties share a position.

    Scores are totalled per player and day before a day is counted towards the seven tables it belongs to.
    """
    scored = jobs.known_achievements_job(spark, base).where(F.col("gamerscore").isNotNull())
    daily = stage(scored.groupBy("gamertag", utc_day(F.col("record_ts")).alias("earned"))
                  .agg(F.sum(F.col("gamerscore").cast("long")).alias("score")), "daily-scores")
    last = daily.agg(F.max("earned")).first()[0]
    days = F.explode(F.sequence(F.col("earned"), F.date_add("earned", LEAGUE_DAYS - 1)))
    table = (daily.select("gamertag", "score", days.alias("day")).where(F.col("day") <= F.lit(last))
             .groupBy("day", "gamertag").agg(F.sum("score").alias("score")))
    return ranking.competition_rank(stage(table, "moving-league"), "day", "score").select("day", "gamertag", "score", "position")
