"""Taking over the history of the presence log: one batch job writes its datasets, and the streams go on from there.

A log of years would keep the streams busy for long before they reach the present.  The batch job reads that
part at once, with the same operators.  It leaves what the streams need to continue as if they had read it
all: each user's largest event time and last offsets, and per key the open session, the titles seen and the
longest session.  They go to the tables that the streams keep up to date anyway.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_DAY, micros, truncate
from gamepulse.operators import games, presence, sessions
from gamepulse.session import scan_chunk_us, stage
from gamepulse.sources import decode
from gamepulse.streaming import stages

APPENDED = ("enriched", "game_presence", "media_presence", "app_presence", "sessions")
UPDATED = ("game_counts", "longest_sessions")
# Number of the tables' first change, before that of any micro-batch.
BEFORE_STREAM = -1


def start_of_last_day(log: DataFrame) -> dt.datetime | None:
    """Midnight UTC before the last message of ``log``."""
    at = log.agg(micros(truncate(F.max("record_ts"), US_PER_DAY)).alias("us")).first().us
    return None if at is None else dt.datetime.fromtimestamp(at / 1e6, dt.timezone.utc)


def backfill(spark: SparkSession, layout: stages.Layout, log: DataFrame, profiles: DataFrame) -> None:
    """Writes the datasets of the presence messages in ``log`` under the layout's history, and all state they leave.

    Run it before any stream of the layout.  It may run again after a failure.
    """
    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(layout.history(name))
        return spark.read.parquet(layout.history(name))

    valid = stage(decode.decode_presence(log), "valid-presence")
    chunk_us = scan_chunk_us(spark)
    enriched = written("enriched", presence.enriched_presence(valid, profiles, chunk_us=chunk_us))
    split = presence.activity_outputs(presence.split_activity(enriched))
    game, _, _ = (written(f"{kind.lower()}_presence", rows) for kind, rows in split.items())

    marked, still_open = stages.mark_sessions(enriched, layout.table("open_sessions").read(spark).limit(0), chunk_us)
    closed = written("sessions", sessions.plausible_game_sessions(sessions.closed_sessions(marked)))
    library = stage(games.game_library(game), "library")
    tables = {
        "sequence_marks": stages.sequence_marks(valid),
        "open_sessions": still_open,
        "game_titles": library.select("key", "titleid", "titlename"),
        "game_players": library.select("key", "gamertag", "real_name").distinct(),
        "game_counts": written("game_counts", library.groupBy("key").agg(F.count(F.lit(1)).alias("games_played"))),
        "longest_sessions": written("longest_sessions", sessions.longest_session(closed)),
    }
    for name, rows in tables.items():
        layout.table(name).upsert(rows, BEFORE_STREAM)
    marked.unpersist()


def whole_dataset(spark: SparkSession, layout: stages.Layout, name: str) -> DataFrame:
    """A dataset's rows from the history and from the streams since; a table's current rows."""
    if name in stages.TABLES:
        return stages.read_output(spark, layout, name)
    past = spark.read.parquet(layout.history(name))
    try:
        return past.unionByName(stages.read_output(spark, layout, name))
    except AnalysisException:  # the streams have written none yet
        return past


def phase_sizes(spark: SparkSession, layout: stages.Layout) -> DataFrame:
    """Per phase ('history', 'live') and dataset the rows written, for tables the keys added or changed."""
    def sizes(name: str) -> DataFrame:
        past, now = spark.read.parquet(layout.history(name)), whole_dataset(spark, layout, name)
        if name in UPDATED:
            live = stages.differing(now, past, ["key"]).agg(F.count(F.lit(1)).alias("rows"))
        else:
            live = now.agg((F.count(F.lit(1)) - F.lit(past.count())).alias("rows"))
        history = past.agg(F.count(F.lit(1)).alias("rows"))
        return (history.select(F.lit("history").alias("phase"), F.lit(name).alias("dataset"), "rows")
                .unionByName(live.select(F.lit("live").alias("phase"), F.lit(name).alias("dataset"), "rows")))

    return reduce(DataFrame.unionByName, [sizes(name) for name in (*APPENDED, *UPDATED)])
