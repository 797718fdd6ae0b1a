"""Play sessions: pairing start, switch and stop events per key, and the session filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_HOUR, chunk_of, micros, whole_seconds_between
from gamepulse.functions.titles import MAX_SESSION_SECONDS, OFFLINE_STATES, activity, title_type
from gamepulse.operators.scan import prefix_aggregate, scan_by_load

ARRIVAL_ORDER = ["record_ts", "kafka_partition", "kafka_offset"]
CLOSE_ORDER = ["close_record_ts", "close_partition", "close_offset"]

SESSION_COLUMNS = ["key", "start_ts", "end_ts", "duration_s", "gamertag", "real_name", "profile_pic_url",
                   "state", "titleid", "titlename", "close_partition", "close_offset", "close_record_ts"]

DEFAULT_CHUNK_US = US_PER_HOUR


def _lead_ignore_nulls(column: str, parts, order) -> F.Column:
    keys = ", ".join(f"`{k}`" for k in parts)
    ords = ", ".join(f"`{c}`" for c in order)
    return F.expr(f"lead(`{column}`) IGNORE NULLS OVER (PARTITION BY {keys} ORDER BY {ords})")


def mark_changes(enriched: DataFrame, closer, offline_states=OFFLINE_STATES,
                 chunk_us: int | None = DEFAULT_CHUNK_US) -> DataFrame:
    """Adds ``activity`` (null when offline, else the title or ''), ``is_change`` (activity differs
    from the key's previous row, nulls compared as values; a key's first row changes when active)
    and ``closing``: the ``closer`` struct of the key's next change row, or null.

    One ordered scan over (key, chunk) windows.  Each chunk is summarised by its
    first and last activity, its first row's closer and its first change after
    the first row; a scan of those summaries per key gives each chunk the activity
    before it and the next change after it.  Changes after a chunk's first row
    depend only on rows inside the chunk, so only the first row needs the carry.
    """
    df = enriched.withColumn("activity", activity(F.col("state"), F.col("titleid"), offline_states))
    df = df.withColumn("_closer", closer)
    parts = ["key"] + (["_chunk"] if chunk_us else [])
    if chunk_us:
        df = df.withColumn("_chunk", chunk_of(F.col("record_ts"), chunk_us))
    w = Window.partitionBy(*parts).orderBy(*ARRIVAL_ORDER)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    boxed = F.struct(F.col("activity").alias("v"))
    df = df.withColumn("_prev_in", F.lag(boxed).over(w))
    df = df.withColumn("_inner_change", F.col("_prev_in").isNotNull()
                       & ~F.col("activity").eqNullSafe(F.col("_prev_in.v")))
    df = df.withColumn("_inner_mark", F.when(F.col("_inner_change"), F.col("_closer")))
    df = df.withColumn("_next_inner", _lead_ignore_nulls("_inner_mark", parts, ARRIVAL_ORDER))
    if not chunk_us:
        first_change = F.col("_prev_in").isNull() & F.col("activity").isNotNull()
        return (df.withColumn("is_change", F.col("_inner_change") | first_change)
                .withColumn("closing", F.col("_next_inner"))
                .drop("_closer", "_prev_in", "_inner_change", "_inner_mark", "_next_inner"))
    df = (df.withColumn("_c_first", F.first(F.struct(boxed.alias("a"), F.col("_closer").alias("c"))).over(whole))
          .withColumn("_c_last", F.last(boxed).over(whole))
          .withColumn("_c_inner", F.first("_inner_mark", ignorenulls=True).over(whole)))
    summary = df.groupBy("key", "_chunk").agg(F.any_value("_c_first").alias("first"),
                                             F.any_value("_c_last").alias("last"),
                                             F.any_value("_c_inner").alias("inner"))
    by_chunk = Window.partitionBy("key").orderBy("_chunk")
    summary = summary.withColumn("_carry", F.lag("last").over(by_chunk))
    summary = summary.withColumn("_first_changes", ~F.col("first.a.v").eqNullSafe(F.col("_carry.v")))
    summary = summary.withColumn("_chunk_change", F.when(F.col("_first_changes"), F.col("first.c"))
                                 .otherwise(F.col("inner")))
    summary = summary.withColumn("_after", _lead_ignore_nulls("_chunk_change", ["key"], ["_chunk"]))
    carry = summary.select("key", "_chunk", "_first_changes", "_after")
    joined = df.join(carry, on=["key", "_chunk"], how="left")
    is_first = F.col("_prev_in").isNull()
    return (joined.withColumn("is_change", F.when(is_first, F.col("_first_changes")).otherwise(F.col("_inner_change")))
            .withColumn("closing", F.coalesce(F.col("_next_inner"), F.col("_after")))
            .drop("_closer", "_prev_in", "_inner_change", "_inner_mark", "_next_inner", "_c_first", "_c_last",
                  "_c_inner", "_first_changes", "_after", "_chunk"))


def pair_sessions(enriched: DataFrame, offline_states=OFFLINE_STATES,
                  chunk_us: int | None = DEFAULT_CHUNK_US, with_close_activity: bool = False) -> DataFrame:
    """Every closed session of every title type and length, one per closing message.

    A session opens at a row whose activity is non-null and differs from the key's
    previous row; it closes at the key's next row whose activity differs.  Opening
    fields come from the opening row, the key and closing position from the closing
    row; sessions never closed are not returned.  Adds ``title_type``, and with
    ``with_close_activity`` the closing row's activity (non-null when it switched title).
    """
    marked = scan_by_load(enriched, "key", chunk_us, lambda part, chunk: mark_closings(part, offline_states, chunk))
    return closed_sessions(marked, with_close_activity)


def mark_closings(enriched: DataFrame, offline_states=OFFLINE_STATES, chunk_us: int | None = DEFAULT_CHUNK_US) -> DataFrame:
    """``mark_changes`` with what a session takes from its closing row."""
    closer = F.struct(
        F.col("event_ts").alias("end_ts"), F.col("kafka_partition").alias("close_partition"),
        F.col("kafka_offset").alias("close_offset"), F.col("record_ts").alias("close_record_ts"),
        activity(F.col("state"), F.col("titleid"), offline_states).alias("close_activity"))
    return mark_changes(enriched, closer, offline_states, chunk_us)


def closed_sessions(marked: DataFrame, with_close_activity: bool = False) -> DataFrame:
    """The sessions that have both ends in the rows of ``mark_closings``."""
    opened = marked.where(F.col("is_change") & F.col("activity").isNotNull() & F.col("closing").isNotNull())
    return opened.select(
        "key",
        F.col("event_ts").alias("start_ts"),
        F.col("closing.end_ts").alias("end_ts"),
        whole_seconds_between(F.col("event_ts"), F.col("closing.end_ts")).alias("duration_s"),
        "gamertag", "real_name", "profile_pic_url", "state",
        F.coalesce(F.col("titleid"), F.lit("")).alias("titleid"),
        "titlename",
        F.col("closing.close_partition").alias("close_partition"),
        F.col("closing.close_offset").alias("close_offset"),
        F.col("closing.close_record_ts").alias("close_record_ts"),
        title_type(F.coalesce(F.col("titleid"), F.lit(""))).alias("title_type"),
        *([F.col("closing.close_activity").alias("close_activity")] if with_close_activity else []),
    )


def open_sessions(enriched: DataFrame, offline_states=OFFLINE_STATES,
                  chunk_us: int | None = DEFAULT_CHUNK_US) -> DataFrame:
    """The session each key still has open after all its rows: the opening row of the key's
    last run of one non-null activity.  Keys whose last row is offline have none."""
    df = mark_changes(enriched, F.struct(F.col("kafka_offset").alias("o")), offline_states, chunk_us)
    return (df.where(F.col("is_change") & F.col("activity").isNotNull() & F.col("closing").isNull())
            .select("key", F.col("event_ts").alias("start_ts"),
                    F.coalesce(F.col("titleid"), F.lit("")).alias("titleid"), "titlename", "state",
                    "gamertag", "real_name", F.col("kafka_partition").alias("open_partition"),
                    F.col("kafka_offset").alias("open_offset")))


def is_plausible(max_seconds: int = MAX_SESSION_SECONDS):
    return F.col("duration_s") < F.lit(max_seconds)


def plausible_game_sessions(sessions: DataFrame, max_seconds: int = MAX_SESSION_SECONDS) -> DataFrame:
    """Sessions under the cap whose title is a game; the published session rows."""
    return sessions.where(is_plausible(max_seconds) & (F.col("title_type") == "GAME")).select(*SESSION_COLUMNS)


def implausible(sessions: DataFrame, max_seconds: int = MAX_SESSION_SECONDS) -> DataFrame:
    """The side output: sessions at or over the cap, of every title type."""
    return sessions.where(~is_plausible(max_seconds))


def longest_session(sessions: DataFrame) -> DataFrame:
    """Per key, the whole session with the greatest duration; the first to close wins ties.

    One partial aggregate (max_by on a struct ordering), so a hot key is reduced
    map-side before the shuffle.
    """
    rank = F.struct(F.col("duration_s"), -micros(F.col("close_record_ts")),
                    -F.col("close_partition"), -F.col("close_offset"))
    rest = [c for c in SESSION_COLUMNS if c != "key"]
    best = F.max_by(F.struct(*rest), rank)
    return sessions.groupBy("key").agg(best.alias("_s")).select("key", *[F.col(f"_s.{c}").alias(c) for c in rest])


def longest_session_history(sessions: DataFrame, chunk_us: int | None = DEFAULT_CHUNK_US) -> DataFrame:
    """After every session, in closing order per key, the key's record holder so far.

    The holder is the running maximum of (duration, earlier closing first), a
    chunked prefix scan, so only a strictly longer session takes over.
    """
    record = F.struct(F.col("duration_s").alias("d"), -micros(F.col("close_record_ts")).alias("r"),
                      (-F.col("close_partition")).alias("p"), (-F.col("close_offset")).alias("o"),
                      F.col("close_partition").alias("cp"), F.col("close_offset").alias("co"),
                      F.col("titleid").alias("t"), F.col("start_ts").alias("s"))
    df = sessions
    chunk = None
    if chunk_us:
        df = df.withColumn("_chunk", chunk_of(F.col("close_record_ts"), chunk_us))
        chunk = "_chunk"
    held = prefix_aggregate(df, ["key"], CLOSE_ORDER, record, "max", "_h", inclusive=True, chunk=chunk)
    return held.select("close_partition", "close_offset", "key",
                       F.col("_h.cp").alias("holder_close_partition"), F.col("_h.co").alias("holder_close_offset"),
                       F.col("_h.d").alias("holder_duration_s"), F.col("_h.t").alias("holder_titleid"),
                       F.col("_h.s").alias("holder_start_ts"))
