"""Interval operators over sessions: concurrency peaks and time-bucketed containment joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_DAY, US_PER_HOUR, chunk_of, floor_div, micros
from gamepulse.operators.scan import prefix_aggregate


def peak_concurrency(intervals: DataFrame, group: str, start: str = "start_ts", end: str = "end_ts",
                     chunk_us: int | None = US_PER_DAY) -> DataFrame:
    """Per group, the greatest number of intervals [start, end) covering one instant, and the
    earliest instant it is reached.

    Each interval adds +1 at its start and -1 at its end; deltas are summed per
    instant (so an end and a start at the same instant cancel, as half-open
    intervals should), and the running sum over instants is the concurrency.  The
    running sum is a chunked prefix scan, so a very popular group stays parallel.
    """
    deltas = (intervals.select(F.col(group), F.col(start).alias("t"), F.lit(1).alias("d"))
              .unionByName(intervals.select(F.col(group), F.col(end).alias("t"), F.lit(-1).alias("d"))))
    net = deltas.groupBy(group, "t").agg(F.sum("d").cast("long").alias("net"))
    chunk = None
    if chunk_us:
        net = net.withColumn("_chunk", chunk_of(F.col("t"), chunk_us))
        chunk = "_chunk"
    conc = prefix_aggregate(net, [group], ["t"], F.col("net"), "sum", "conc", inclusive=True, chunk=chunk)
    best = F.max(F.struct(F.col("conc"), -micros(F.col("t")), F.col("t")))
    return conc.groupBy(group).agg(best.alias("_b")).select(
        group, F.col("_b.conc").alias("peak"), F.col("_b.t").alias("peak_ts"))


def hour_buckets(df: DataFrame, start: str, end: str, unit_us: int = US_PER_HOUR) -> DataFrame:
    """One row per time bucket that a non-empty interval [start, end) touches (``bucket`` column).

    Intervals are short (plausible sessions last under nine hours), so each
    explodes into a handful of rows; empty or negative intervals touch none.
    """
    first = floor_div(micros(F.col(start)), unit_us)
    last = floor_div(micros(F.col(end)) - 1, unit_us)
    return (df.where(F.col(end) > F.col(start))
            .withColumn("bucket", F.explode(F.sequence(first, last))))


def count_within(intervals: DataFrame, interval_id: list[str], interval_key: str, events: DataFrame,
                 event_key: str, event_ts: str, value: str, start: str = "start_ts", end: str = "end_ts",
                 unit_us: int = US_PER_HOUR) -> DataFrame:
    """For every interval, how many events of the same key fall in [start, end) and the sum of
    their ``value`` (0 when none).

    A range join done as an equi-join on (key, time bucket) plus the exact
    containment test: an event meets only the few intervals of its key that touch
    its bucket, never every interval of the key.
    """
    spans = hour_buckets(intervals.select(*interval_id, interval_key, start, end), start, end, unit_us)
    evs = events.select(F.col(event_key).alias("_ek"), F.col(event_ts).alias("_ets"), F.col(value).alias("_val"),
                        floor_div(micros(F.col(event_ts)), unit_us).alias("bucket"))
    hits = spans.join(evs, (spans[interval_key] == evs["_ek"]) & (spans["bucket"] == evs["bucket"])
                      & (evs["_ets"] >= spans[start]) & (evs["_ets"] < spans[end]), "inner")
    per = hits.groupBy(*interval_id).agg(F.count(F.lit(1)).alias("matches"),
                                         F.sum(F.col("_val").cast("long")).alias("total"))
    return (intervals.join(per, on=interval_id, how="left")
            .withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))
            .withColumn("total", F.coalesce(F.col("total"), F.lit(0)).cast("long")))
