"""Bounded-memory summaries: distinct-count sketches and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 12


def distinct_estimate(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated distinct count from a fixed-size HLL sketch (mergeable across partitions), as a whole number >= 1."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
    return F.greatest(F.round(est), F.lit(1)).cast("long")


def _misra_gries(k: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            values = batch[column]
            n += len(values)
            summary = summary.add(values.value_counts(dropna=False), fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"item": summary.index.astype(object), "est": summary.values.astype("int64"),
                            "n": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "est": [0], "n": [n]})], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Items holding at least ``min_share`` of the rows, found in one pass with bounded memory.

    Each partition keeps a Misra-Gries summary of at most k = 1/error counters
    (merging exact counts of each Arrow batch, then subtracting the (k+1)-th largest
    count); summaries are merged by adding counts.  Estimates never exceed the true
    count and fall short by at most error x n, so every item at ``min_share`` is
    returned and none below ``min_share - 2 x error``.  Returns item, est, n.
    """
    k = int(round(1 / error))
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(k, column), "item string, est long, n long")
    merged = parts.groupBy("item").agg(F.sum("est").alias("est"), F.sum("n").alias("n"))
    total = merged.agg(F.sum("n")).scalar()
    return (merged.where(F.col("item").isNotNull())
            .where(F.col("est") >= F.lit(min_share - error) * total)
            .select("item", "est", total.alias("n")))
