"""Ranks computed without gathering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.scan import prefix_aggregate


def competition_rank(df: DataFrame, group: str, score: str, out: str = "position",
                     score_chunk: int | None = 1 << 12) -> DataFrame:
    """``out`` = 1 + number of rows of the same group with a strictly greater ``score`` (1, 1, 3).

    Counts rows per (group, score) first - a histogram with one row per distinct
    score - then sums the histogram in descending score order.  Only the histogram
    is scanned, so a group with millions of rows still ranks in parallel.
    """
    hist = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(score).desc()]
    chunk = None
    if score_chunk:
        hist = hist.withColumn("_chunk", -F.floor(F.col(score) / F.lit(score_chunk)).cast("long"))
        chunk = "_chunk"
    above = prefix_aggregate(hist, [group], order, F.col("_n"), "sum", "_above", chunk=chunk)
    pos = above.select(group, score, (F.coalesce(F.col("_above"), F.lit(0)) + 1).cast("long").alias(out))
    return df.join(pos, on=[group, score], how="inner")
