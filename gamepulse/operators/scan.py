"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

Several jobs walk each key's rows in arrival order: the stale test keeps a running
maximum, session pairing looks at the previous row and the next change, the
changelogs keep running counts and records.  A plain ``Window.partitionBy(key)``
puts every row of a key into one task, so a hot key (the shared ``unknown`` key,
a very active player, one Kafka partition) becomes one huge sort.

These helpers split each key's rows into *chunks* by a coarse column that grows
with the order (for example the hour of ``record_ts``).  Each (key, chunk) is a
separate window partition; a small per-chunk summary is scanned per key in chunk
order and joined back, carrying the state across chunk boundaries.  The big side
is shuffled once, by (key, chunk).  Each chunk's summary is taken from a
whole-chunk window column, so it is read from that same shuffle (a reused
exchange) instead of recomputing the input; only the summaries (keys x chunks
rows) are shuffled again.

With ``chunk=None`` the helpers fall back to a plain per-key window, which is
cheaper when no key is large.  ``scan_by_load`` gives each key the way that suits
it: most keys have few rows an hour, so their summaries would be as many as their rows.

Keys must be non-null.  The chunk column must be non-decreasing along ``order``
within a key, and is added by the caller so it can share the same window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def busy_keys(rows: DataFrame, key: str) -> list:
    """The keys with more than a quarter of the rows that a shuffle task gets on average, so at most four per task."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") > rows.count() / (4 * tasks)).select(key).collect()]


def scan_by_load(rows: DataFrame, key: str, chunk_us: int | None, scan: Callable[[DataFrame, int | None], DataFrame],
                 busy: list | None = None) -> DataFrame:
    """``scan(rows, chunk_us)``, where only busy keys are cut into chunks and all others are scanned whole.

    ``rows`` are read several times, so they should be a table or cached; ``busy`` spares counting them.
    """
    if chunk_us and busy is None:
        busy = busy_keys(rows, key)
    if not chunk_us or not busy:
        return scan(rows, None)
    is_busy = F.col(key).isin(busy)
    return scan(rows.where(~is_busy), None).unionByName(scan(rows.where(is_busy), chunk_us))


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def within_chunk(keys: Sequence[str], chunk: str | None, order: Sequence[str | Column]):
    """The window of one key's rows in one chunk (or of the whole key), in order."""
    parts = list(keys) + ([chunk] if chunk else [])
    return Window.partitionBy(*parts).orderBy(*_cols(order))


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, within)
    if kind == "min":
        return F.least(carry, within)
    return (F.when(carry.isNull() & within.isNull(), F.lit(None))
            .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))))


def prefix_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     value: Column, kind: str, out: str, *, inclusive: bool = False,
                     chunk: str | None = None) -> DataFrame:
    """Adds ``out``: max, min or sum of ``value`` over the key's rows before this one
    (and this one when ``inclusive``), skipping nulls; null when there are none."""
    agg = _AGGS[kind]
    end = 0 if inclusive else -1
    w = within_chunk(keys, chunk, order).rowsBetween(UNBOUNDED, end)
    if chunk is None:
        return df.withColumn(out, agg(value).over(w))
    whole = within_chunk(keys, chunk, order).rowsBetween(UNBOUNDED, Window.unboundedFollowing)
    scanned = (df.withColumn("_pv", value).withColumn("_within", agg(F.col("_pv")).over(w))
               .withColumn("_chunk_total", agg(F.col("_pv")).over(whole)))
    summary = scanned.groupBy(*keys, chunk).agg(F.any_value("_chunk_total").alias("_total"))
    by_chunk = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(UNBOUNDED, -1)
    carry = summary.select(*keys, chunk, agg("_total").over(by_chunk).alias("_carry"))
    joined = scanned.join(carry, on=[*keys, chunk], how="left")
    return (joined.withColumn(out, _combine(kind, F.col("_carry"), F.col("_within")))
            .drop("_pv", "_within", "_chunk_total", "_carry"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 value: Column, out: str, *, chunk: str | None = None) -> DataFrame:
    """Adds ``out``: struct(v) of the key's previous row in order, null when there is none.

    Wrapping the value in a struct tells "no previous row" (null) apart from
    "previous row whose value is null" (a struct holding null).
    """
    boxed = F.struct(value.alias("v"))
    w = within_chunk(keys, chunk, order)
    if chunk is None:
        return df.withColumn(out, F.lag(boxed).over(w))
    whole = w.rowsBetween(UNBOUNDED, Window.unboundedFollowing)
    scanned = (df.withColumn("_box", boxed)
               .withColumn("_within", F.lag("_box").over(w))
               .withColumn("_chunk_last", F.last("_box").over(whole)))
    summary = scanned.groupBy(*keys, chunk).agg(F.any_value("_chunk_last").alias("_last"))
    by_chunk = Window.partitionBy(*keys).orderBy(chunk)
    carry = summary.select(*keys, chunk, F.lag("_last").over(by_chunk).alias("_carry"))
    joined = scanned.join(carry, on=[*keys, chunk], how="left")
    return (joined.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
            .drop("_box", "_within", "_chunk_last", "_carry"))


def _lead_ignore_nulls(column: str, keys: Sequence[str], order_sql: str) -> Column:
    parts = ", ".join(f"`{k}`" for k in keys)
    return F.expr(f"lead(`{column}`) IGNORE NULLS OVER (PARTITION BY {parts} ORDER BY {order_sql})")


def _order_sql(order: Sequence[str]) -> str:
    return ", ".join(f"`{c}`" for c in order)


def next_marked_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    marker: Column, out: str, *, chunk: str | None = None) -> DataFrame:
    """Adds ``out``: the ``marker`` value of the first later row of the key whose marker is
    non-null (a "lead ignoring nulls"), or null when no later row is marked.

    ``order`` must be column names here.
    """
    parts = list(keys) + ([chunk] if chunk else [])
    scanned = df.withColumn("_mark", marker).withColumn(
        "_within", _lead_ignore_nulls("_mark", parts, _order_sql(order)))
    if chunk is None:
        return scanned.withColumnRenamed("_within", out).drop("_mark")
    whole = within_chunk(keys, chunk, order).rowsBetween(UNBOUNDED, Window.unboundedFollowing)
    scanned = scanned.withColumn("_chunk_first", F.first("_mark", ignorenulls=True).over(whole))
    summary = scanned.groupBy(*keys, chunk).agg(F.any_value("_chunk_first").alias("_fm"))
    carry = summary.select(*keys, chunk, _lead_ignore_nulls("_fm", keys, f"`{chunk}`").alias("_carry"))
    joined = scanned.join(carry, on=[*keys, chunk], how="left")
    return (joined.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
            .drop("_mark", "_within", "_chunk_first", "_carry"))
