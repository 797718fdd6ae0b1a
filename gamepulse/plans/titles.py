"""Games compared: who plays what else, who keeps playing, when it is played, and what it earns.

Every function takes (spark, base folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_HOUR, US_PER_SECOND, US_PER_WEEK, floor_div, micros
from gamepulse.operators import intervals, presence
from gamepulse.plans import jobs
from gamepulse.session import stage

SIMILAR_TITLES = 10


def similar_titles(spark: SparkSession, base: str, most: int = SIMILAR_TITLES) -> DataFrame:
    """For each game the ``most`` games whose players are most alike (Jaccard similarity of their players).

    Players who own the same games are one weighted library, and pairs are counted map-side before they are
    shuffled.  What remains grows with the catalogue of titles, not with the number of players.  Similarities
    are told apart exactly up to some 60 million players.
    """
    owned = (jobs.game_presence(spark, base).where((F.col("key") != presence.UNKNOWN_KEY) & (F.col("titleid") != ""))
             .groupBy("key").agg(F.sort_array(F.collect_set("titleid")).alias("titles")))
    libraries = stage(owned.groupBy("titles").agg(F.count(F.lit(1)).alias("keys")), "libraries")
    players = libraries.select(F.explode("titles").alias("titleid"), "keys").groupBy("titleid").agg(F.sum("keys").alias("players"))
    later = F.slice("titles", F.col("_at") + 2, F.size("titles"))
    pairs = (libraries.select("titles", "keys", F.posexplode("titles").alias("_at", "a"))
             .select("a", "keys", F.explode(later).alias("b"))
             .groupBy("a", "b").agg(F.sum("keys").alias("shared")))
    sized = (pairs.join(players.select(F.col("titleid").alias("a"), F.col("players").alias("_pa")), "a")
             .join(players.select(F.col("titleid").alias("b"), F.col("players").alias("_pb")), "b")
             .withColumn("similarity", F.col("shared") / (F.col("_pa") + F.col("_pb") - F.col("shared"))))
    both = sized.select(F.explode(F.array(F.struct(F.col("a").alias("titleid"), F.col("b").alias("similar_titleid")),
                                          F.struct(F.col("b").alias("titleid"), F.col("a").alias("similar_titleid")))).alias("_t"),
                        "shared", "similarity").select("_t.*", "shared", "similarity")
    best = Window.partitionBy("titleid").orderBy(F.desc("similarity"), F.desc("shared"), "similar_titleid")
    return (both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
            .select("titleid", F.col("position").cast("long"), "similar_titleid", "shared", "similarity"))


def title_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """For each game and week: how many of the listed players who started it then play it so many weeks later."""
    week = floor_div(micros(F.col("event_ts")), US_PER_WEEK)
    played = (jobs.game_presence(spark, base).where(F.col("key") != presence.UNKNOWN_KEY)
              .groupBy(F.coalesce("titleid", F.lit("")).alias("titleid"), "key").agg(F.collect_set(week).alias("weeks")))
    counts = (played.select("titleid", F.array_min("weeks").alias("_start"), F.explode("weeks").alias("_week"))
              .groupBy("titleid", "_start", (F.col("_week") - F.col("_start")).alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("players")))
    cohort = Window.partitionBy("titleid", "_start")
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("players"))).over(cohort)
    return counts.withColumn("cohort_size", size).select(
        "titleid", F.timestamp_micros(F.col("_start") * F.lit(US_PER_WEEK)).alias("cohort_week"), "weeks_later", "cohort_size",
        "players", (F.col("players") / F.col("cohort_size")).alias("retention"))


def hourly_play_load(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour: the sessions and players in it and the time they play within it."""
    spans = intervals.hour_buckets(jobs.play_sessions_job(spark, base).select("key", "start_ts", "end_ts"), "start_ts", "end_ts")
    opens, closes = F.col("bucket") * F.lit(US_PER_HOUR), (F.col("bucket") + 1) * F.lit(US_PER_HOUR)
    within = F.least(micros(F.col("end_ts")), closes) - F.greatest(micros(F.col("start_ts")), opens)
    per_player = spans.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("n"), F.sum(within).alias("us"))
    return (per_player.groupBy("bucket").agg(F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("players"), F.sum("us").alias("us"))
            .select(F.timestamp_micros(opens).alias("hour_start"), "sessions", "players",
                    (F.col("us") / US_PER_SECOND).alias("played_s")))


def _game_name(name: str) -> F.Column:
    """A game's name without trademark signs, surrounding white space and case, by which the two logs are matched."""
    return F.lower(F.regexp_replace(F.regexp_replace(F.col(name), "™", ""), r"(?U)^\s+|\s+$", ""))


def title_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per game name: time played by listed players against achievements earned, and the score per hour played."""
    played = (jobs.play_sessions_job(spark, base).where(F.col("key") != presence.UNKNOWN_KEY)
              .groupBy(_game_name("titlename").alias("game"), "titleid", "key")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("duration_s").alias("s"))
              .groupBy("game").agg(F.countDistinct("titleid").alias("title_ids"), F.sum("n").alias("sessions"),
                                   F.countDistinct("key").alias("players"), F.sum("s").alias("played_s")))
    earned = (jobs.known_achievements_job(spark, base).groupBy(_game_name("contentname").alias("game"), "gamertag")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("gamerscore").cast("long")).alias("s"))
              .groupBy("game").agg(F.sum("n").alias("achievements"), F.count(F.lit(1)).alias("achievers"), F.sum("s").alias("score")))
    counts = ["title_ids", "sessions", "players", "played_s", "achievements", "achievers", "score"]
    named = F.col("game") != ""
    card = played.where(named).join(earned.where(named), "game", "full").na.fill(0, counts)
    per_hour = F.when(F.col("played_s") > 0, 3600 * F.col("score") / F.col("played_s"))
    return card.select("game", *counts, per_hour.alias("score_per_hour"))
