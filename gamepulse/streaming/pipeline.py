"""Running the streaming stages over a log that arrives in slices.

After each slice every stage runs once with ``availableNow``, which takes all
that its input gained in one micro-batch and stops; the next slice resumes it
from its checkpoints.  Stages run one after another, so a stage reads only
committed output of the stage before it and never half a micro-batch.  The
friend list is loaded once per run and shared by the enrichment and the
known-player filter, or it arrives page by page like the logs and both take up
what is new.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.plans import jobs
from gamepulse.session import shared_dir
from gamepulse.sources import friends, logs, replay
from gamepulse.streaming import stages

AVAILABLE_NOW = {"availableNow": True}
CONTINUOUS = {"processingTime": "0 seconds"}

PRESENCE_STAGES = ("enriched", "split", "sessions", "games_played", "longest")
ACHIEVEMENT_STAGES = ("known", "weekly")

# Messages of a micro-batch for each core of the cluster, unless the session setting says otherwise.
SLICE_ROWS = 500_000
SLICE_ROWS_CONF = "gamepulse.stream.rowsPerCore"
LEAST_SLICES = 3


def prepare(spark: SparkSession, purpose: str = "stream", publish: bool = False) -> stages.Layout:
    """A fresh shared folder for the inputs, outputs and checkpoints of one run, and with ``publish`` its topics."""
    return layout_at(shared_dir(spark, purpose), publish)


def layout_at(root: str, publish: bool = False) -> stages.Layout:
    return stages.Layout(root, f"{root}/in/presence", f"{root}/in/achievements", f"{root}/topics" if publish else None,
                         friend_input=f"{root}/in/friend_pages")


class FriendList:
    """The friend list of one run, read once and staged in the run's folder."""

    def __init__(self, spark: SparkSession, base: str, layout: stages.Layout):
        path = layout.out("friend_list")
        jobs.friend_list(spark, base).write.mode("overwrite").parquet(path)
        self.entries = spark.read.parquet(path)
        self.profiles = friends.latest_user_profiles(self.entries)
        self.tags = friends.listed_gamertags(self.entries)


def _start(spark: SparkSession, layout: stages.Layout, stage: str, friend_list: FriendList | None, trigger: dict,
           isolate_unknown: bool = False):
    if stage == "friend_list":
        return stages.start_friend_list(spark, layout, trigger)
    if stage == "enriched":
        return stages.start_enriched(spark, layout, friend_list.profiles if friend_list else None, trigger, isolate_unknown)
    if stage == "split":
        return stages.start_split(spark, layout, trigger)
    if stage == "sessions":
        return stages.start_sessions(spark, layout, trigger)
    if stage == "overdue":
        return stages.start_overdue(spark, layout, trigger)
    if stage == "games_played":
        return stages.start_games_played(spark, layout, trigger)
    if stage == "longest":
        return stages.start_longest(spark, layout, trigger)
    if stage == "known":
        return stages.start_known(spark, layout, friend_list.tags if friend_list else None, trigger)
    if stage == "weekly":
        return stages.start_weekly(spark, layout, trigger, spark.read.parquet(layout.out("log_partitions")))
    if stage == "publishing":
        return stages.start_publishing(spark, layout, trigger)
    if stage == "quarantine_counts":
        return stages.start_quarantine_counts(spark, layout, trigger)
    raise ValueError(stage)


def _interrupt(queries) -> None:
    """Stops each query while it works on a micro-batch, or just after."""
    for q in queries:
        while q.isActive and not q.status["isTriggerActive"] and not q.lastProgress:
            time.sleep(0.05)
        q.stop()


def run_stage(spark: SparkSession, layout: stages.Layout, stage: str, friend_list: FriendList | None,
              interrupt: bool = False, isolate_unknown: bool = False) -> None:
    """Runs one stage on all input it has not seen yet; with ``interrupt`` it is first stopped midway."""
    if interrupt:
        _interrupt(_start(spark, layout, stage, friend_list, CONTINUOUS, isolate_unknown))
    for q in _start(spark, layout, stage, friend_list, AVAILABLE_NOW, isolate_unknown):
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def slice_count(*messages: DataFrame, least: int = LEAST_SLICES) -> int:
    """Slices of each log that give every core about SLICE_ROWS messages, so a larger cluster takes fewer steps."""
    spark = messages[0].sparkSession
    rows = int(spark.conf.get(SLICE_ROWS_CONF, str(SLICE_ROWS))) * spark.sparkContext.defaultParallelism
    return max(least, *(-(-log.count() // rows) for log in messages))


def run(spark: SparkSession, base: str, layout: stages.Layout, friend_list: FriendList | None, stage_names,
        slices: int | None = None, interrupt_at: int | None = None, isolate_unknown: bool = False,
        since: dt.datetime | None = None) -> None:
    """Delivers the logs of ``base`` in ``slices`` slices, by default as many as their size asks for, and
    runs the stages after each.

    At slice ``interrupt_at`` (from 0) every stage is stopped midway and resumed.  With ``since`` only messages
    recorded from then on are delivered.  Where "friend_list" is among the stages, each slice brings the friend-list
    pages that had been fetched by its last message.
    """
    def recorded(log: DataFrame) -> DataFrame:
        return log.where(F.col("record_ts") >= F.lit(since)) if since else log

    presence = recorded(logs.read_presence_log(spark, base)) if "enriched" in stage_names else None
    scores = recorded(logs.read_achievement_log(spark, base)) if "known" in stage_names else None
    pages = logs.read_friend_pages(spark, base) if "friend_list" in stage_names else None
    if "weekly" in stage_names:
        scores.select("kafka_partition").distinct().write.parquet(layout.out("log_partitions"))
    slices = slices or slice_count(*(log for log in (presence, scores) if log is not None))
    presence = replay.slices_by_time(presence, slices) if presence is not None else None
    scores = replay.slices_by_offset(scores, slices) if scores is not None else None
    for i in range(slices):
        if pages:
            ends = [part[i].agg(F.max("record_ts").alias("end")).first().end for part in (presence, scores) if part]
            fetched = F.col("fetched_at") <= F.lit(max((end for end in ends if end), default=None))
            replay.deliver(pages.where(fetched), layout.friend_input)
            pages = pages.where(~F.coalesce(fetched, F.lit(False)))
        if presence:
            replay.deliver(presence[i], layout.presence_input)
        if scores:
            replay.deliver(scores[i], layout.achievement_input)
        for stage in stage_names:
            run_stage(spark, layout, stage, friend_list, i == interrupt_at, isolate_unknown)


def dataset_counts(spark: SparkSession, layout: stages.Layout) -> DataFrame:
    """Row counts of the published datasets, counts tables reduced to their current rows."""
    sizes = {
        "enriched": stages.read_output(spark, layout, "enriched").count(),
        "game_presence": stages.read_output(spark, layout, "game_presence").count(),
        "media_presence": stages.read_output(spark, layout, "media_presence").count(),
        "app_presence": stages.read_output(spark, layout, "app_presence").count(),
        "sessions": stages.read_output(spark, layout, "sessions").count(),
        "game_counts": stages.read_output(spark, layout, "game_counts").count(),
        "known_achievements": stages.read_output(spark, layout, "known_achievements").count(),
        "longest_sessions": stages.read_output(spark, layout, "longest_sessions").count(),
    }
    return spark.createDataFrame(sorted(sizes.items()), "dataset string, rows long")
