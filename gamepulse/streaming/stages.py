"""The activity jobs as checkpointed Structured Streaming stages.

Stages connect through their output folders, as the jobs connect through topics:

  presence log    -> enriched (+ presence quarantine)
  enriched        -> game / media / app presence          (three file sinks)
  enriched        -> sessions, implausible sessions, and the table of open sessions
  presence log and open sessions -> alerts for sessions that are open for too long
  game presence   -> the tables of game libraries and game counts
  sessions        -> the table of longest sessions
  achievement log -> known achievements (+ achievement quarantine)
  known           -> the tables of weekly scores and of final league tables
  both quarantines -> quarantine counts
  friend-list pages -> the tables of profile versions and listed gamertags, for streams that follow new fetches

Every query has its own checkpoint.  File sinks are exactly-once through their metadata log.  What grows
by key is kept in tables that are updated in place (``tables``): each micro-batch is joined to the rows of
its own keys and goes through the same operators as the batch jobs, so a key with most of the rows is
spread over tasks there too.  Appended rows of such a stage go to a ``batch_id=N`` folder each, in overwrite
mode, so a micro-batch that runs again replaces its earlier attempt.

With ``Layout.topics`` set, every dataset is also published in wire form, changes of tables as they happen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.functions.timefns import US_PER_SECOND, floor_div, micros
from gamepulse.functions.titles import MAX_SESSION_SECONDS, OFFLINE_STATES
from gamepulse.operators import games, presence, ranking, scores, sessions
from gamepulse.operators.scan import busy_keys, scan_by_load
from gamepulse.session import scan_chunk_us
from gamepulse.sources import decode, friends, logs, sinks, wire
from gamepulse.streaming.tables import BUCKETS, KeyedTable

OFFSET_RANGE = 1 << 20

ENRICHED_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()), T.StructField("event_ts", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("gamertag", T.StringType()),
    T.StructField("real_name", T.StringType()), T.StructField("profile_pic_url", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("titleid", T.StringType()),
    T.StructField("titlename", T.StringType()),
])
SPLIT_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("title_type", T.StringType())])
SESSION_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()), T.StructField("duration_s", T.LongType()),
    T.StructField("gamertag", T.StringType()), T.StructField("real_name", T.StringType()),
    T.StructField("profile_pic_url", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("titleid", T.StringType()), T.StructField("titlename", T.StringType()),
    T.StructField("close_partition", T.IntegerType()), T.StructField("close_offset", T.LongType()),
    T.StructField("close_record_ts", T.TimestampType()), T.StructField("batch_id", T.LongType()),
])
KNOWN_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()), T.StructField("record_key", T.StringType()),
    T.StructField("gamertag", T.StringType()), T.StructField("gamerscore", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in ("date", "gamername", "name", "description", "icon",
                                                   "contentname", "contentimage", "platform")],
    T.StructField("rarityscore", T.IntegerType()), T.StructField("raritycategory", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()), T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])


_SESSION_DDL = ("key string, start_ts timestamp, end_ts timestamp, duration_s long, gamertag string, real_name string, "
                "profile_pic_url string, state string, titleid string, titlename string, close_partition int, "
                "close_offset long, close_record_ts timestamp")
_OVERDUE_DDL = ("open_partition int, open_offset long, key string, opened_ts timestamp, deadline_ts timestamp, titleid string, "
                "titlename string")
_OFFSETS_DDL = "kafka_partition int, offset_range long, last_offset long"
# Tables by name: columns, keys, and the columns whose rows lie together.
TABLES = {
    "sequence_marks": ("userid string, kafka_partition int, high_water_ts timestamp, last_offset long", ["userid", "kafka_partition"],
                       ["userid"]),
    "rejected_offsets": (_OFFSETS_DDL, ["kafka_partition", "offset_range"], []),
    "achievement_offsets": (_OFFSETS_DDL, ["kafka_partition", "offset_range"], []),
    "profile_versions": ("page_id long, position int, fetched_at timestamp, userid string, display_name string, real_name string, "
                         "profile_pic_url string, gamertag string", ["userid", "fetched_at"], ["userid"]),
    "tag_listings": ("gamertag string, listed_from timestamp", ["gamertag"], []),
    "open_sessions": ("key string, start_ts timestamp, titleid string, titlename string, state string, gamertag string, "
                      "real_name string, profile_pic_url string, open_partition int, open_offset long, opened_ts timestamp",
                      ["key"], []),
    "log_clock": ("log string, record_ts timestamp", ["log"], []),
    "overdue_sessions": (_OVERDUE_DDL, ["open_partition", "open_offset"], []),
    "game_titles": ("key string, titleid string, titlename string", ["key", "titleid"], ["key"]),
    "game_players": ("key string, gamertag string, real_name string", ["key"], []),
    "game_counts": ("key string, games_played long", ["key"], []),
    "longest_sessions": (_SESSION_DDL, ["key"], []),
    "first_offsets": ("kafka_partition int, week_idx long, first_offset long", ["kafka_partition", "week_idx"], []),
    "weekly_scores": ("gamertag string, week_start timestamp, week_end timestamp, score long", ["gamertag", "week_start"], []),
    "final_league": ("week_start timestamp, gamertag string, score long, position long", ["week_start", "gamertag"], []),
}


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its inputs, outputs and checkpoints.

    Inputs are folders of log files or ``kafka://servers/topic``.  ``topics``, if set, is where messages are
    published: a folder, or ``kafka://servers``.  ``buckets`` is the number of parts of each table.
    ``friend_input`` is a folder of fetched friend-list pages, for streams that take up new ones as they run.
    """

    root: str
    presence_input: str
    achievement_input: str
    topics: str | None = None
    buckets: int = BUCKETS
    friend_input: str | None = None

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def history(self, name: str) -> str:
        return f"{self.root}/history/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> KeyedTable:
        schema, keys, together = TABLES[name]
        return KeyedTable(self.out(name), schema, keys, together, self.buckets)


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


def new_messages(rows: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages of a micro-batch that are no redeliveries, each once, and what they change in ``seen``.

    ``seen`` has the last offset of each range of offsets, so it grows by a row per range and not per message.  Each
    partition's messages must arrive in the order of their offsets.
    """
    place = ["kafka_partition", "offset_range"]
    ranged = rows.withColumn("offset_range", floor_div(F.col("kafka_offset"), OFFSET_RANGE)).join(F.broadcast(seen), place, "left")
    new = ranged.where(F.col("last_offset").isNull() | (F.col("kafka_offset") > F.col("last_offset")))
    changes = new.groupBy(*place).agg(F.max("kafka_offset").alias("last_offset"))
    return logs.distinct_messages(new.select(*rows.columns)), changes


def _file_sink(df: DataFrame, layout: Layout, name: str, trigger: dict):
    w = (df.writeStream.format("parquet").option("path", layout.out(name))
         .option("checkpointLocation", layout.checkpoint(name)).outputMode("append").queryName(name))
    return _trigger(w, trigger).start()


def _batch_sink(df: DataFrame, layout: Layout, name: str, trigger: dict, write_batch, mode: str = "append"):
    w = (df.writeStream.foreachBatch(write_batch).option("checkpointLocation", layout.checkpoint(name))
         .outputMode(mode).queryName(name))
    return _trigger(w, trigger).start()


def _write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _publish(layout: Layout, topic: str, messages: DataFrame, batch_id: int) -> None:
    if layout.topics:
        sinks.publish_batch(messages, layout.topics, topic, batch_id)


# ---- friend list -------------------------------------------------------------------------------

def start_friend_list(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Fetched friend-list pages -> every version of each user's profile, and the first listing of each gamertag.

    Pages arrive in the order in which they were fetched, and before the messages recorded after them.
    """
    versions, tags = layout.table("profile_versions"), layout.table("tag_listings")

    def write(batch: DataFrame, batch_id: int) -> None:
        listed = friends.load_friend_list(batch).persist()
        users = listed.where("userid is not null")
        held = versions.matching(users)
        latest = friends.last_of_each_fetch(users.unionByName(held))
        # a held version is written again even if it no longer differs from the one before
        again = latest.join(held.select(*versions.keys), versions.keys, "left_semi")
        changes = friends.changed_profiles(latest).unionByName(again).distinct()
        versions.upsert(differing(changes, held, versions.keys), batch_id)
        first = listed.where("gamertag is not null").groupBy("gamertag").agg(F.min("fetched_at").alias("listed_from"))
        tags.upsert(first.join(tags.matching(first), "gamertag", "left_anti"), batch_id)
        listed.unpersist()

    pages = spark.readStream.schema(logs.FRIEND_PAGES_SCHEMA).parquet(layout.friend_input)
    return [_batch_sink(pages, layout, "friend_list", trigger, write)]


# ---- presence ----------------------------------------------------------------------------------

def continue_sequence(valid: DataFrame, marks: DataFrame, chunk_us: int | None = presence.DEFAULT_CHUNK_US
                      ) -> tuple[DataFrame, DataFrame]:
    """The valid messages of a micro-batch that are neither redelivered nor stale, and what they change in ``marks``.

    ``marks`` has each user's largest event time and last offset by log partition, from earlier micro-batches.  The rows
    of one busy user are scanned in time chunks side by side, as in the batch job.
    """
    before = marks.groupBy("userid").agg(
        F.max("high_water_ts").alias("_high"),
        F.map_from_entries(F.collect_list(F.struct("kafka_partition", "last_offset"))).alias("_seen"))
    last = F.col("_seen")[F.col("kafka_partition")]
    new = valid.join(before, "userid", "left").where(last.isNull() | (F.col("kafka_offset") > last)).drop("_seen")
    busy = busy_keys(valid, "userid") if chunk_us else None
    kept = scan_by_load(new, "userid", chunk_us, presence.in_sequence, busy).where(F.col("_high").isNull() | (F.col("event_ts") >= F.col("_high"))).drop("_high")
    return kept, sequence_marks(new, marks)


def sequence_marks(valid: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Each user's largest event time and last offset by log partition, those of ``before`` included."""
    rows = valid.select("userid", "kafka_partition", F.col("event_ts").alias("high_water_ts"), F.col("kafka_offset").alias("last_offset"))
    return (rows.unionByName(before) if before is not None else rows).groupBy("userid", "kafka_partition").agg(
        F.max("high_water_ts").alias("high_water_ts"), F.max("last_offset").alias("last_offset"))


def start_enriched(spark: SparkSession, layout: Layout, profiles: DataFrame | None, trigger: dict,
                   isolate_unknown: bool = False) -> list:
    """Presence log -> enriched presence (stale test against each user's mark) and the quarantine.

    Without ``profiles`` each message gets the profile that was current when it was recorded, from the table that
    ``start_friend_list`` keeps.  With ``isolate_unknown`` each player missing from the friend list is keyed
    'unknown:<userid>', so downstream per-key state is not one shared hot key.
    """
    marks, rejected = layout.table("sequence_marks"), layout.table("rejected_offsets")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if marks.has(spark, batch_id):  # all else was written before
            return marks.settle(spark)
        payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
        fields = decode.with_presence_fields(batch).select(*decode.PRESENCE_COLUMNS, payload, "reason").persist()
        _write_rejected(fields, rejected, layout.out("presence_quarantine"), batch_id)
        valid = fields.where("reason is null").select(*decode.PRESENCE_COLUMNS)
        held = marks.matching(valid).persist()
        kept, changes = continue_sequence(valid, held, scan_chunk_us(spark))
        complete = presence.drop_incomplete(kept)
        if profiles is not None:
            enriched = presence.enrich(complete, profiles, isolate_unknown)
        else:
            versions = friends.with_periods(layout.table("profile_versions").matching(valid))
            enriched = presence.enrich_as_recorded(complete, versions, isolate_unknown)
        _write_batch_folder(enriched.select(*presence.ENRICHED_COLUMNS), layout.out("enriched"), batch_id)
        marks.upsert(changes, batch_id)
        held.unpersist()
        fields.unpersist()

    return [_batch_sink(logs.stream_log(spark, layout.presence_input), layout, "enriched", trigger, write)]


def _write_rejected(fields: DataFrame, seen: KeyedTable, path: str, batch_id: int) -> None:
    """Adds the messages with a ``reason`` to a quarantine, each once."""
    spark = fields.sparkSession
    if seen.has(spark, batch_id):
        return seen.settle(spark)
    bad, changes = new_messages(fields.where("reason is not null").select(*decode.QUARANTINE_COLUMNS), seen.read(spark))
    _write_batch_folder(bad, path, batch_id)
    seen.upsert(changes, batch_id)


def read_enriched_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    """Whole micro-batches of enriched presence: a limit on files could split one and lose the order of a key."""
    return spark.readStream.schema(ENRICHED_SCHEMA).parquet(layout.out("enriched"))


def start_split(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Enriched presence -> three append-only outputs: game, media and app presence."""
    queries = []
    for kind in ("GAME", "MEDIA", "APP"):
        split = presence.split_activity(read_enriched_stream(spark, layout)).where(F.col("title_type") == kind)
        queries.append(_file_sink(split, layout, f"{kind.lower()}_presence", trigger))
    return queries


def continue_sessions(batch: DataFrame, open_now: DataFrame, chunk_us: int | None = sessions.DEFAULT_CHUNK_US
                      ) -> tuple[DataFrame, DataFrame]:
    """The sessions that a micro-batch of enriched presence closes, and what it changes in ``open_now``."""
    marked, changes = mark_sessions(batch, open_now, chunk_us)
    return sessions.closed_sessions(marked), changes


def mark_sessions(batch: DataFrame, open_now: DataFrame, chunk_us: int | None) -> tuple[DataFrame, DataFrame]:
    """The events that open a session, with ``opened_ts`` and the closing event if it is there, and what a
    micro-batch changes in ``open_now``.

    An open session takes part as the event that opened it, before all others, whatever the clock of its log
    partition said.  The rows of a busy key are paired in time chunks side by side, as in the batch job.  A key
    whose session is closed for good changes to a row without title.
    """
    first = F.timestamp_micros(F.lit(0))
    reopened = open_now.where("titleid is not null").select(
        F.col("open_partition").alias("kafka_partition"), F.col("open_offset").alias("kafka_offset"), first.alias("record_ts"),
        F.col("start_ts").alias("event_ts"), "key", "gamertag", "real_name", "profile_pic_url", "state", "titleid", "titlename",
        "opened_ts")
    rows = batch.withColumn("opened_ts", F.col("record_ts")).select(*reopened.columns).unionByName(reopened)
    marked = scan_by_load(rows, "key", chunk_us, lambda part, chunk: sessions.mark_closings(part, OFFLINE_STATES, chunk))
    marked = marked.where("is_change and activity is not null").persist()
    still_open = marked.where(F.col("closing").isNull())
    changed = marked.where(F.col("closing").isNotNull() | (F.col("record_ts") != first)).select("key").distinct()
    opened = still_open.select(
        "key", F.col("event_ts").alias("start_ts"), F.col("activity").alias("titleid"), "titlename", "state", "gamertag", "real_name",
        "profile_pic_url", F.col("kafka_partition").alias("open_partition"), F.col("kafka_offset").alias("open_offset"), "opened_ts")
    return marked, changed.join(opened, "key", "left")


def _overdue(rows: DataFrame, partition: str, offset: str, title: str) -> DataFrame:
    """Sessions with the time by which they should have ended."""
    deadline = F.timestamp_micros(micros(F.col("opened_ts")) + MAX_SESSION_SECONDS * US_PER_SECOND)
    return rows.select(F.col(partition).alias("open_partition"), F.col(offset).alias("open_offset"), "key", "opened_ts",
                       deadline.alias("deadline_ts"), F.col(title).alias("titleid"), "titlename")


def start_sessions(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Enriched presence -> plausible game sessions, implausible sessions, and each key's open session.

    A session without closing event stays open however long it takes.
    """
    table = layout.table("open_sessions")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if table.has(spark, batch_id):  # all else was written before
            return table.settle(spark)
        marked, changes = mark_sessions(batch, table.matching(batch), scan_chunk_us(spark))
        closed = sessions.closed_sessions(marked)
        published = sessions.plausible_game_sessions(closed)
        _write_batch_folder(published, layout.out("sessions"), batch_id)
        _write_batch_folder(sessions.implausible(closed), layout.out("implausible_sessions"), batch_id)
        too_long = micros(F.col("closing.close_record_ts")) - micros(F.col("opened_ts")) >= MAX_SESSION_SECONDS * US_PER_SECOND
        late = _overdue(marked.where(too_long), "kafka_partition", "kafka_offset", "activity")
        _write_batch_folder(late, layout.out("late_closings"), batch_id)
        _publish(layout, "sessions", wire.encode_sessions(published), batch_id)
        table.upsert(changes, batch_id)
        marked.unpersist()

    return [_batch_sink(read_enriched_stream(spark, layout), layout, "sessions", trigger, write)]


def start_overdue(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Presence log -> one alert for each session still open when the log passes its deadline.

    Any message moves the clock, even one that can't be decoded.  Sessions that the same slice of the log opens, leaves
    open past their deadline and closes are reported by the session stage, which must have taken the slice before.
    """
    clock, alerts, open_now = (layout.table(name) for name in ("log_clock", "overdue_sessions", "open_sessions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if alerts.has(spark, batch_id):
            return alerts.settle(spark)
        times = batch.select("record_ts").unionByName(clock.read(spark).select("record_ts"))
        clock.upsert(times.agg(F.lit("presence").alias("log"), F.max("record_ts").alias("record_ts")), batch_id)
        now = clock.read(spark).first().record_ts
        running = _overdue(open_now.read(spark).where("titleid is not null"), "open_partition", "open_offset", "titleid")
        found = running.where(F.col("deadline_ts") <= F.lit(now))
        try:
            found = found.unionByName(spark.read.schema(_OVERDUE_DDL).parquet(layout.out("late_closings")).drop("batch_id"))
        except AnalysisException:  # no session has ended yet
            pass
        alerts.upsert(found.join(alerts.read(spark), ["open_partition", "open_offset"], "left_anti"), batch_id)

    return [_batch_sink(logs.stream_log(spark, layout.presence_input).select("record_ts"), layout, "overdue_sessions", trigger, write)]


def differing(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` does not hold as they are."""
    rest = [c for c in new.columns if c not in keys]
    held = old.select(*keys, F.struct(*rest).alias("_held"))
    return new.join(held, keys, "left").where(~F.struct(*[F.col(c) for c in rest]).eqNullSafe(F.col("_held"))).drop("_held")


def start_games_played(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Game presence -> each key's library of titles and its number of titles.

    Counts are taken from the library, so they are right after any stop.  Only changed counts are published.
    """
    titles, players, counts = layout.table("game_titles"), layout.table("game_players"), layout.table("game_counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        library = games.game_library(batch).persist()
        found = library.select("key", "titleid", "titlename")
        titles.upsert(found.join(titles.matching(found), ["key", "titleid"], "left_anti"), batch_id)
        named = library.select("key", "gamertag", "real_name").distinct()
        players.upsert(differing(named, players.matching(named), ["key"]), batch_id)
        counted = titles.matching(found).groupBy("key").agg(F.count(F.lit(1)).alias("games_played"))
        changes = differing(counted, counts.matching(counted), ["key"]).persist()
        if not counts.has(batch.sparkSession, batch_id):
            messages = changes.select(F.col("key").alias("message_key"), wire.int32_bytes(F.col("games_played")).alias("value"))
            _publish(layout, "game_counts", messages, batch_id)
        counts.upsert(changes, batch_id)
        changes.unpersist()
        library.unpersist()

    game = spark.readStream.schema(SPLIT_SCHEMA).parquet(layout.out("game_presence"))
    return [_batch_sink(game, layout, "game_counts", trigger, write)]


def start_longest(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Sessions -> the longest session per key; the first to close wins ties."""
    table = layout.table("longest_sessions")

    def write(batch: DataFrame, batch_id: int) -> None:
        held = table.matching(batch)
        best = sessions.longest_session(batch.select(*sessions.SESSION_COLUMNS).unionByName(held.select(*sessions.SESSION_COLUMNS)))
        changes = differing(best, held, ["key"]).persist()
        if not table.has(batch.sparkSession, batch_id):
            _publish(layout, "longest_sessions", wire.encode_longest(changes), batch_id)
        table.upsert(changes, batch_id)
        changes.unpersist()

    closed = spark.readStream.schema(SESSION_SCHEMA).parquet(layout.out("sessions"))
    return [_batch_sink(closed, layout, "longest_sessions", trigger, write)]


# ---- achievements ------------------------------------------------------------------------------

def start_known(spark: SparkSession, layout: Layout, listed_tags: DataFrame | None, trigger: dict) -> list:
    """Achievement log -> achievements of listed players, and the quarantine.

    Without ``listed_tags`` a message counts if its player had been listed when it was recorded, by the table that
    ``start_friend_list`` keeps.
    """
    seen = layout.table("achievement_offsets")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if seen.has(spark, batch_id):  # all else was written before
            return seen.settle(spark)
        new, changes = new_messages(batch, seen.read(spark))
        fields = decode.with_achievement_fields(new).persist()
        _write_batch_folder(fields.where("reason is not null").select(*decode.QUARANTINE_COLUMNS), layout.out("achievement_quarantine"), batch_id)
        good = fields.where("reason is null").select("record_key", *decode.ACHIEVEMENT_COLUMNS)
        if listed_tags is not None:
            known = good.join(listed_tags.select("gamertag"), "gamertag", "left_semi")
        else:
            known = good.join(layout.table("tag_listings").matching(good), "gamertag").where("record_ts >= listed_from")
        _write_batch_folder(known.select(*good.columns), layout.out("known_achievements"), batch_id)
        seen.upsert(changes, batch_id)
        fields.unpersist()

    return [_batch_sink(logs.stream_log(spark, layout.achievement_input), layout, "known_achievements", trigger, write)]


def start_weekly(spark: SparkSession, layout: Layout, trigger: dict, partitions: DataFrame) -> list:
    """Known achievements -> weekly totals per gamertag, and the league table of each week that is over.

    A week closes for a log partition once that has passed its end.  This goes by the first offset of each week in
    each partition, which is kept from one micro-batch to the next.  Each partition's messages must arrive in the
    order of their offsets.  A week that is closed in all ``partitions`` (``kafka_partition``) of the log can't change
    any more; its league table is then added once and whole.
    """
    firsts, totals, league = (layout.table(name) for name in ("first_offsets", "weekly_scores", "final_league"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if totals.has(batch.sparkSession, batch_id):
            totals.settle(batch.sparkSession)
        else:
            add(batch, batch_id)
        spark = batch.sparkSession
        reached = firsts.read(spark).groupBy("kafka_partition").agg(F.max("week_idx").alias("week"))
        slowest = F.when(F.count("week") == F.count(F.lit(1)), F.min("week"))
        over = partitions.join(reached, "kafka_partition", "left").agg(slowest.alias("week")).first().week
        # no week is over (a null comparison) while a partition has no row yet
        final = scores.with_week(totals.read(spark), "week_start").where(F.col("score").isNotNull() & (F.col("week_idx") < F.lit(over)))
        fresh = final.join(league.read(spark).select("week_start").distinct(), "week_start", "left_anti")
        league.upsert(ranking.competition_rank(fresh, "week_start", "score").select("week_start", "gamertag", "score", "position"), batch_id)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        new = scores.first_offsets(batch).unionByName(firsts.read(spark)).groupBy("kafka_partition", "week_idx").agg(
            F.min("first_offset").alias("first_offset"))
        firsts.upsert(differing(new, firsts.read(spark), ["kafka_partition", "week_idx"]), batch_id)
        counted = scores.weekly_totals(scores.mark_late(batch, firsts.read(spark)).where("not is_late"))
        keys = ["gamertag", "week_start", "week_end"]
        summed = counted.unionByName(totals.matching(counted)).groupBy(*keys).agg(F.sum("score").alias("score"))
        changes = differing(summed.join(counted.select(*keys), keys, "left_semi"), totals.matching(counted), keys).persist()
        _publish(layout, "weekly_scores", wire.encode_weekly_scores(changes).withColumnRenamed("week_start", "record_ts"), batch_id)
        totals.upsert(changes, batch_id)
        changes.unpersist()
        batch.unpersist()

    known = spark.readStream.schema(KNOWN_SCHEMA).parquet(layout.out("known_achievements"))
    return [_batch_sink(known, layout, "weekly_scores", trigger, write)]


def start_quarantine_counts(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Both quarantines -> messages per (source, reason), republished whole each micro-batch."""
    p = spark.readStream.schema(QUARANTINE_SCHEMA).parquet(layout.out("presence_quarantine")).select(
        F.lit("presence").alias("source"), "reason")
    a = spark.readStream.schema(QUARANTINE_SCHEMA).parquet(layout.out("achievement_quarantine")).select(
        F.lit("achievements").alias("source"), "reason")
    counts = p.unionByName(a).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("messages"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(layout.out("quarantine_counts"))

    return [_batch_sink(counts, layout, "quarantine_counts", trigger, write, mode="complete")]


def start_publishing(spark: SparkSession, layout: Layout, trigger: dict) -> list:
    """Each appended dataset but sessions -> its topic, one message per row in wire form."""
    def rows(name: str, schema: T.StructType) -> DataFrame:
        return spark.readStream.schema(schema).parquet(layout.out(name))

    topics = {name: wire.encode_enriched(rows(name, SPLIT_SCHEMA)) for name in ("game_presence", "media_presence", "app_presence")}
    topics |= {"enriched": wire.encode_enriched(read_enriched_stream(spark, layout)),
               "known_achievements": wire.encode_achievements(rows("known_achievements", KNOWN_SCHEMA))}
    return [sinks.publish_stream(messages, layout.topics, name, layout.checkpoint(f"topic-{name}"), trigger)
            for name, messages in topics.items()]


# ---- reading the published tables ----------------------------------------------------------------

def read_output(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The current rows of a table, or all rows that the streams appended to a dataset."""
    if name in TABLES:
        return layout.table(name).read(spark)
    return spark.read.parquet(layout.out(name)).drop("batch_id", "record_key")


def game_libraries(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every title of each key with its first name, and the key's last profile."""
    return read_output(spark, layout, "game_titles").join(read_output(spark, layout, "game_players"), "key")


def open_sessions(spark: SparkSession, layout: Layout) -> DataFrame:
    """The session that each key has open."""
    return read_output(spark, layout, "open_sessions").where("titleid is not null").drop("opened_ts", "profile_pic_url")
