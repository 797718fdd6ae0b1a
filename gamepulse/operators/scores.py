"""Achievement operators: known-player filter, lateness, weekly totals and their changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_WEEK, floor_div, micros
from gamepulse.operators.scan import prefix_aggregate

# Offsets per chunk when scanning one log partition in offset order.
DEFAULT_OFFSET_CHUNK = 1 << 20


def keep_known_users(achievements: DataFrame, listed_tags: DataFrame) -> DataFrame:
    """Semi join on the exact gamertag against every tag ever listed; repeated listings add nothing."""
    return achievements.join(listed_tags.select("gamertag"), on="gamertag", how="left_semi")


def with_week(df: DataFrame, ts: str = "record_ts") -> DataFrame:
    """Adds the seven-day window (aligned to 1970-01-01 UTC) of ``ts``: week_idx, week_start, week_end."""
    idx = floor_div(micros(F.col(ts)), US_PER_WEEK)
    return (df.withColumn("week_idx", idx)
            .withColumn("week_start", F.timestamp_micros(F.col("week_idx") * F.lit(US_PER_WEEK)))
            .withColumn("week_end", F.timestamp_micros((F.col("week_idx") + 1) * F.lit(US_PER_WEEK))))


def first_offsets(known: DataFrame) -> DataFrame:
    """The smallest offset of each week in each log partition."""
    return with_week(known).groupBy("kafka_partition", "week_idx").agg(F.min("kafka_offset").alias("first_offset"))


def mark_late(known: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Adds ``is_late``: some row at a lower offset of the same log partition already reached
    (or passed) the end of this row's week, so the week had closed when this row arrived.

    Equivalent form that needs no per-partition sort: a row of week w is late exactly
    when its offset exceeds the smallest offset of any row of a later week in its
    partition.  That cut-off table has one row per (partition, week), a size fixed by
    the log's partition count and time span, not by its volume.  ``firsts`` gives the
    ``first_offsets`` of a log of which ``known`` is only a part.
    """
    df = with_week(known)
    firsts = first_offsets(known) if firsts is None else firsts
    later = Window.partitionBy("kafka_partition").orderBy(F.col("week_idx").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    cutoffs = firsts.select("kafka_partition", "week_idx", F.min("first_offset").over(later).alias("_cutoff"))
    marked = df.join(cutoffs, on=["kafka_partition", "week_idx"], how="left")
    return marked.withColumn("is_late", F.coalesce(F.col("kafka_offset") > F.col("_cutoff"), F.lit(False))) \
        .drop("_cutoff")


def on_time(known: DataFrame) -> DataFrame:
    return mark_late(known).where(~F.col("is_late")).drop("is_late")


def with_stream_time(known: DataFrame, offset_chunk: int | None = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Adds ``stream_ts``: the greatest record_ts among rows at lower offsets of the same partition.

    A log has few partitions, so the scan is split into offset ranges to stay parallel.
    """
    chunk = "_chunk" if offset_chunk else None
    df = known.withColumn("_chunk", floor_div(F.col("kafka_offset"), offset_chunk)) if chunk else known
    out = prefix_aggregate(df, ["kafka_partition"], ["kafka_offset"], F.col("record_ts"), "max",
                           "stream_ts", chunk=chunk)
    return out.drop("_chunk") if chunk else out


def weekly_totals(rows: DataFrame) -> DataFrame:
    """Sum of gamerscore per (gamertag, week) as a 64-bit integer; null when every score is null."""
    return (with_week(rows).groupBy("gamertag", "week_start", "week_end")
            .agg(F.sum(F.col("gamerscore").cast("long")).alias("score"))
            .select("gamertag", "week_start", "week_end", "score"))


def weekly_score_history(counted: DataFrame, offset_chunk: int | None = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Running weekly total per (gamertag, week) after every counted row, in (partition, offset) order."""
    df = with_week(counted)
    chunk = None
    if offset_chunk:
        df = df.withColumn("_chunk", F.struct(F.col("kafka_partition"), floor_div(F.col("kafka_offset"), offset_chunk)))
        chunk = "_chunk"
    out = prefix_aggregate(df, ["gamertag", "week_idx"], ["kafka_partition", "kafka_offset"],
                           F.col("gamerscore").cast("long"), "sum", "score", inclusive=True, chunk=chunk)
    return out.select("kafka_partition", "kafka_offset", "gamertag", "week_start", "score")
