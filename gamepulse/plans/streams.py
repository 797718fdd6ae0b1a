"""The streaming jobs as queries: each replays the raw logs of ``base`` as an ordered stream, runs
the needed stages to completion with checkpoints, and returns the published table as a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.sources import logs
from gamepulse.streaming import backfill, pipeline, stages


def _run(spark: SparkSession, base: str, stage_names, purpose: str, interrupt_at: int | None = None,
         isolate_unknown: bool = False, publish: bool = False):
    layout = pipeline.prepare(spark, purpose, publish)
    friend_list = pipeline.FriendList(spark, base, layout)
    pipeline.run(spark, base, layout, friend_list, stage_names, interrupt_at=interrupt_at,
                 isolate_unknown=isolate_unknown)
    return layout


def stream_enriched_presence(spark: SparkSession, base: str) -> DataFrame:
    layout = _run(spark, base, ["enriched"], "stream-enriched")
    return stages.read_output(spark, layout, "enriched")


def stream_split_presence(spark: SparkSession, base: str) -> DataFrame:
    layout = _run(spark, base, ["enriched", "split"], "stream-split")
    parts = [stages.read_output(spark, layout, f"{k}_presence") for k in ("game", "media", "app")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_play_sessions(spark: SparkSession, base: str) -> DataFrame:
    layout = _run(spark, base, ["enriched", "sessions"], "stream-sessions")
    return stages.read_output(spark, layout, "sessions")


def stream_overdue_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions that were still open nine hours after they began, each reported once, as soon as the log was that far."""
    layout = _run(spark, base, ["enriched", "sessions", "overdue"], "stream-overdue")
    return stages.read_output(spark, layout, "overdue_sessions")


def stream_sessions_isolated(spark: SparkSession, base: str) -> DataFrame:
    """Play sessions from the stream with each unlisted player keyed 'unknown:<userid>', so the
    session state of unlisted players is spread over many keys instead of one."""
    layout = _run(spark, base, ["enriched", "sessions"], "stream-isolated", isolate_unknown=True)
    return stages.read_output(spark, layout, "sessions")


def stream_games_played(spark: SparkSession, base: str) -> DataFrame:
    layout = _run(spark, base, ["enriched", "split", "games_played"], "stream-games")
    return stages.read_output(spark, layout, "game_counts")


def stream_game_library(spark: SparkSession, base: str) -> DataFrame:
    """Every title that each key has played, kept up to date from the stream."""
    layout = _run(spark, base, ["enriched", "split", "games_played"], "stream-library")
    return stages.game_libraries(spark, layout)


def publish_all_topics(spark: SparkSession, base: str) -> DataFrame:
    """Runs all streaming jobs and returns what they published: every message of appended datasets, and the
    last one of each key where messages are updates (of each gamertag and week for weekly scores)."""
    layout = _run(spark, base, [*pipeline.PRESENCE_STAGES, *pipeline.ACHIEVEMENT_STAGES, "publishing"], "stream-topics", publish=True)

    def messages(topic: str) -> DataFrame:
        return spark.read.parquet(f"{layout.topics}/{topic}").withColumn("topic", F.lit(topic))

    events = [messages(t) for t in ("enriched", "game_presence", "media_presence", "app_presence", "sessions", "known_achievements")]
    updates = [messages(t).groupBy("topic", "message_key", "record_ts").agg(F.max_by("value", "batch_id").alias("value"))
               for t in ("game_counts", "weekly_scores", "longest_sessions")]
    return reduce(DataFrame.unionByName, [m.select("topic", "message_key", "value") for m in events + updates])


def stream_longest_sessions(spark: SparkSession, base: str) -> DataFrame:
    layout = _run(spark, base, ["enriched", "sessions", "longest"], "stream-longest")
    return stages.read_output(spark, layout, "longest_sessions")


def stream_known_achievements(spark: SparkSession, base: str) -> DataFrame:
    layout = _run(spark, base, ["known"], "stream-known")
    return stages.read_output(spark, layout, "known_achievements")


def stream_weekly_gamerscore(spark: SparkSession, base: str) -> DataFrame:
    """Weekly totals kept up to date from the stream, without rows that arrived after their week closed."""
    layout = _run(spark, base, ["known", "weekly"], "stream-weekly")
    return stages.read_output(spark, layout, "weekly_scores")


def stream_final_league(spark: SparkSession, base: str) -> DataFrame:
    """The league table of each week that no late achievement can change any more."""
    layout = _run(spark, base, ["known", "weekly"], "stream-league")
    return stages.read_output(spark, layout, "final_league")


def stream_quarantine_counts(spark: SparkSession, base: str) -> DataFrame:
    layout = _run(spark, base, ["enriched", "known", "quarantine_counts"], "stream-quarantine")
    return stages.read_output(spark, layout, "quarantine_counts")


def live_players_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Per title, keys whose session is still open after the stream has consumed all presence."""
    layout = _run(spark, base, ["enriched", "sessions"], "stream-live")
    open_now = stages.open_sessions(spark, layout)
    return open_now.groupBy("titleid").agg(F.count(F.lit(1)).alias("live_keys"))


def resume_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Every stage stopped in its second micro-batch, with more input to come, and resumed from its checkpoints."""
    layout = _run(spark, base, list(pipeline.PRESENCE_STAGES) + list(pipeline.ACHIEVEMENT_STAGES),
                  "stream-resume", interrupt_at=1)
    return pipeline.dataset_counts(spark, layout)


def backfill_then_stream(spark: SparkSession, base: str) -> DataFrame:
    """What each phase wrote when all days but the last come from one batch job and the last day from the streams.

    The streams are stopped midway and resumed.
    """
    return backfill.phase_sizes(spark, backfilled_streams(spark, base))


def backfilled_streams(spark: SparkSession, base: str, slices: int | None = None) -> stages.Layout:
    """Runs both phases over the presence log; ``backfill.whole_dataset`` reads what they wrote together."""
    layout = pipeline.prepare(spark, "stream-backfill")
    friend_list = pipeline.FriendList(spark, base, layout)
    log = logs.read_presence_log(spark, base)
    handover = backfill.start_of_last_day(log)
    backfill.backfill(spark, layout, log.where(F.col("record_ts") < F.lit(handover)), friend_list.profiles)
    pipeline.run(spark, base, layout, friend_list, pipeline.PRESENCE_STAGES, slices, interrupt_at=1, since=handover)
    return layout


def stream_refreshed_friends(spark: SparkSession, base: str) -> DataFrame:
    """Enriched presence and known achievements, each by the friend list as it was when the message was recorded.

    New pages of the list arrive while the streams run, which take them up without a restart.
    """
    layout = pipeline.prepare(spark, "stream-refreshed")
    pipeline.run(spark, base, layout, None, ["friend_list", "enriched", "known"], interrupt_at=1)
    place = ["kafka_partition", "kafka_offset"]
    seen = stages.read_output(spark, layout, "enriched").select(
        F.lit("presence").alias("source"), *place, "key", "real_name", "profile_pic_url")
    none = F.lit(None).cast("string")
    earned = stages.read_output(spark, layout, "known_achievements").select(
        F.lit("achievement").alias("source"), *place, F.col("gamertag").alias("key"), none.alias("real_name"), none.alias("profile_pic_url"))
    return seen.unionByName(earned)
