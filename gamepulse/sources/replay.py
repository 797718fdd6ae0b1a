"""Delivering a log table in slices of arrival order, the way a message log hands it to a stream.

A slice holds all messages up to some point that no earlier slice held, so a
stream that takes whole slices never sees a message before an earlier one of the
same log partition.  Rows within a slice lie in any number of files, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.timefns import micros


def slices_by_time(log: DataFrame, count: int) -> list[DataFrame]:
    """``log`` cut into ``count`` slices of about equal size by record time, for logs whose record time
    never decreases along a partition.  The cuts are plain comparisons, so a scan skips other slices' row groups."""
    shares = [i / count for i in range(1, count)]
    cuts = log.agg(F.percentile_approx(micros(F.col("record_ts")), shares).alias("cuts")).first()["cuts"] if shares else []
    bounds = [F.timestamp_micros(F.lit(c)) for c in cuts or [0] * len(shares)]
    ts = F.col("record_ts")
    first = ts.isNull() | (ts <= bounds[0]) if bounds else F.lit(True)
    return [log.where(first), *(log.where((ts > low) & (ts <= high)) for low, high in zip(bounds, bounds[1:])),
            *(log.where(ts > low) for low in bounds[-1:])]


def slices_by_offset(log: DataFrame, count: int) -> list[DataFrame]:
    """``log`` cut into ``count`` slices of equal shares of each partition's offsets, for logs whose timestamps are
    set by producers and can go backwards.  The cuts are plain comparisons too, one for each log partition."""
    ends = log.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high")).collect()

    def part(i: int) -> DataFrame:
        inside = F.lit(False)
        for r in ends:
            first, last = (r.low + (r.high - r.low + 1) * k // count for k in (i, i + 1))
            inside |= F.col("kafka_partition").eqNullSafe(r.kafka_partition) & (F.col("kafka_offset") >= first) & (F.col("kafka_offset") < last)
        return log.where(inside)

    return [part(i) for i in range(count)]


def deliver(messages: DataFrame, folder: str) -> None:
    """Adds one slice to the folder that a stream reads, in files of equal size so that every core gets a share.

    The log's own files may hold very unequal parts of a slice.
    """
    columns = [c for c in ("kafka_partition", "kafka_offset", "page_id") if c in messages.columns]
    files = messages.sparkSession.sparkContext.defaultParallelism
    messages.repartition(files, *columns).write.mode("append").parquet(folder)
