"""Reports built on the job outputs: play time, activity, titles, data quality, scores.

Every function takes (spark, base folder) and returns a lazy DataFrame.  Counts of
distinct keys use exact aggregates (reduced map-side); per-key ordered work uses
the chunked scans of ``operators.scan``; nothing gathers a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions.timefns import US_PER_DAY, US_PER_HOUR, US_PER_SECOND, US_PER_WEEK, chunk_of, floor_div, \
    micros, truncate, utc_day, week_start
from gamepulse.functions.titles import title_type
from gamepulse.operators import games, intervals, presence, ranking, scores, sessions, sketches
from gamepulse.operators.graph import connected_components, materialize, pagerank
from gamepulse.operators.scan import prefix_aggregate
from gamepulse.plans import jobs
from gamepulse.session import scan_chunk_us, stage
from gamepulse.sources import friends, logs, wire

UNKNOWN = presence.UNKNOWN_KEY


def _known_key(df: DataFrame) -> DataFrame:
    return df.where(F.col("key") != F.lit(UNKNOWN))


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _zero_if_null(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def _trim_lower(col: F.Column) -> F.Column:
    """Leading and trailing Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


# ---- play time ---------------------------------------------------------------------------------

def playtime_per_title_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per (title, UTC start day): sessions, distinct player keys and total seconds."""
    s = jobs.play_sessions_job(spark, base)
    return (s.groupBy("titleid", utc_day(F.col("start_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("key").alias("players"),
                 F.sum("duration_s").cast("long").alias("total_s")))


def weekly_playtime_per_player(spark: SparkSession, base: str) -> DataFrame:
    """Per (key, week of start): sessions, total and longest seconds, distinct titles."""
    s = jobs.play_sessions_job(spark, base)
    return (s.groupBy("key", week_start(F.col("start_ts")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration_s").cast("long").alias("total_s"),
                 F.max("duration_s").alias("longest_s"), F.countDistinct("titleid").alias("titles")))


# Upper bounds (exclusive) of the session-length buckets, in seconds, with their labels.
LENGTH_BUCKETS = [(0, "negative"), (60, "0-1m"), (600, "1-10m"), (1800, "10-30m"), (3600, "30-60m"),
                  (7200, "1-2h"), (14400, "2-4h"), (32400, "4-9h")]
LAST_BUCKET = "9h+"


def session_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Closed sessions of every type and length, counted per (title type, length bucket)."""
    s = jobs.all_closed_sessions(spark, base)
    bucket = None
    for bound, label in LENGTH_BUCKETS:
        cond = F.col("duration_s") < bound
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = bucket.otherwise(LAST_BUCKET)
    return (s.groupBy("title_type", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration_s").cast("long").alias("total_s")))


def _switches(spark: SparkSession, base: str) -> DataFrame:
    s = sessions.pair_sessions(stage(jobs.enriched(spark, base), "enriched"), chunk_us=scan_chunk_us(spark),
                               with_close_activity=True)
    return s.where(F.col("close_activity").isNotNull()).select(
        "key", F.col("titleid").alias("from_titleid"), F.col("close_activity").alias("to_titleid"))


def title_switches(spark: SparkSession, base: str) -> DataFrame:
    """Direct switches from one title to another without going offline, with distinct players."""
    return (_switches(spark, base).groupBy("from_titleid", "to_titleid")
            .agg(F.count(F.lit(1)).alias("switches"), F.countDistinct("key").alias("players")))


def title_switch_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of titles over the switch graph weighted by switch counts."""
    edges = title_switches(spark, base).select(
        F.col("from_titleid").alias("src"), F.col("to_titleid").alias("dst"), F.col("switches").alias("weight"))
    return pagerank(edges).select(F.col("id").alias("titleid"), "rank")


def peak_concurrent_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per title, the most plausible sessions running at once and the first instant it happened."""
    s = jobs.play_sessions_job(spark, base).where(F.col("duration_s") > 0).select("titleid", "start_ts", "end_ts")
    return intervals.peak_concurrency(stage(s, "session-intervals"), "titleid", chunk_us=scan_chunk_us(spark))


def session_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per title: session count and approximate 50th, 90th and 99th percentile lengths (rank error 1e-4)."""
    s = jobs.play_sessions_job(spark, base)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], 10000)
    return (s.groupBy("titleid").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("titleid", "sessions", F.col("_q")[0].cast("long").alias("p50_s"),
                    F.col("_q")[1].cast("long").alias("p90_s"), F.col("_q")[2].cast("long").alias("p99_s")))


def play_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Per listed player key: the longest run of consecutive UTC days with a session start.

    Works on distinct (key, day) pairs, so a key has at most one row per day of data.
    """
    days = (_known_key(jobs.play_sessions_job(spark, base))
            .select("key", utc_day(F.col("start_ts")).alias("day")).distinct())
    w = Window.partitionBy("key").orderBy("day")
    runs = days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("key", "_run").agg(F.count(F.lit(1)).alias("len"), F.min("day").alias("start"))
    best = F.max(F.struct(F.col("len"), -F.unix_date(F.col("start")), F.col("start")))
    streak = per_run.groupBy("key").agg(best.alias("_b"), F.sum("len").alias("play_days"))
    return streak.select("key", F.col("_b.len").cast("long").alias("streak_days"),
                         F.col("_b.start").alias("streak_start"), F.col("play_days").cast("long"))


def achievements_during_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per listed player's plausible session: achievements unlocked while it ran and their score."""
    s = _known_key(jobs.play_sessions_job(spark, base))
    known = jobs.known_achievements_job(spark, base)
    counted = intervals.count_within(s, ["close_partition", "close_offset"], "key", known, "gamertag",
                                     "record_ts", "gamerscore")
    return counted.select("close_partition", "close_offset", "key", "duration_s",
                          F.col("matches").alias("achievements"), F.col("total").alias("score"))


def co_play_groups(spark: SparkSession, base: str) -> DataFrame:
    """Communities of listed players linked by overlapping sessions of the same game, chains included.

    Per title, sessions sorted by start form overlap blocks: a new block starts when
    a session begins at or after every earlier session of the title has ended (a
    running maximum of end times).  Every block links its players to the smallest
    key of their day, and those to the smallest key of the block, so no pairs are
    enumerated and a title that is always being played is no single hot key.  Components of those links come from
    the iterative star algorithm.
    """
    s = materialize(_known_key(jobs.play_sessions_job(spark, base)))
    linkable = s.where((F.col("titleid") != "") & (F.col("end_ts") > F.col("start_ts"))).select(
        "titleid", "key", "start_ts", "end_ts", "close_partition", "close_offset",
        chunk_of(F.col("start_ts"), US_PER_DAY).alias("_chunk"))
    order = ["start_ts", "end_ts", "key", "close_partition", "close_offset"]
    scanned = prefix_aggregate(linkable, ["titleid"], order, F.col("end_ts"), "max", "_prev_end", chunk="_chunk")
    starts = scanned.withColumn(
        "_new", (F.col("_prev_end").isNull() | (F.col("start_ts") >= F.col("_prev_end"))).cast("long"))
    numbered = prefix_aggregate(starts, ["titleid"], order, F.col("_new"), "sum", "block", inclusive=True,
                                chunk="_chunk")
    players = materialize(numbered.select("titleid", "block", "_chunk", "key").distinct())
    day_hubs = players.groupBy("titleid", "block", "_chunk").agg(F.min("key").alias("hub"))
    block_hubs = day_hubs.groupBy("titleid", "block").agg(F.min("hub").alias("top"))
    edges = (players.join(day_hubs, ["titleid", "block", "_chunk"]).select(F.col("key").alias("src"), F.col("hub").alias("dst"))
             .unionByName(day_hubs.join(block_hubs, ["titleid", "block"])
                          .select(F.col("hub").alias("src"), F.col("top").alias("dst"))))
    nodes = s.select(F.col("key").alias("id"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, on="component").select(F.col("id").alias("key"), F.col("component").alias("group_id"),
                                                   F.col("group_size").cast("long"))


# ---- presence activity ----------------------------------------------------------------------

def daily_active_players(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of non-offline presence: events, distinct keys and distinct keys playing games."""
    sp = jobs.split(spark, base)
    return (sp.groupBy(utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("key").alias("active_keys"),
                 F.countDistinct(F.when(F.col("title_type") == "GAME", F.col("key"))).alias("game_keys")))


def approx_daily_active_players(spark: SparkSession, base: str) -> DataFrame:
    """Per day: exact events and an HLL-sketch estimate of distinct keys (sketches merge across partitions).

    2^16 registers per day give a relative standard error of about 0.4%.
    """
    sp = jobs.split(spark, base)
    return (sp.groupBy(utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 sketches.distinct_estimate(F.col("key"), lg_k=16).alias("active_keys_est")))


def top_titles_by_players(spark: SparkSession, base: str) -> DataFrame:
    """The twenty game titles with the most distinct player keys (ties: more events, then titleid)."""
    g = jobs.game_presence(spark, base).withColumn("titleid", F.coalesce(F.col("titleid"), F.lit("")))
    per = g.groupBy("titleid").agg(F.countDistinct("key").alias("players"), F.count(F.lit(1)).alias("events"))
    top = per.orderBy(F.col("players").desc(), F.col("events").desc(), F.col("titleid").asc()).limit(20)
    w = Window.orderBy(F.col("players").desc(), F.col("events").desc(), F.col("titleid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "titleid", "players", "events")


def approx_top_titles(spark: SparkSession, base: str) -> DataFrame:
    """Game titles in at least 1% of game presence, from one bounded-memory Misra-Gries pass."""
    g = jobs.game_presence(spark, base).select(F.coalesce(F.col("titleid"), F.lit("")).alias("titleid"))
    hh = sketches.heavy_hitters(g, "titleid", min_share=0.01, error=0.0005)
    return hh.select(F.col("item").alias("titleid"), F.col("est").alias("events_est"))


def approx_games_played(spark: SparkSession, base: str) -> DataFrame:
    """Per key, distinct games estimated from a fixed-size HLL sketch."""
    g = jobs.game_presence(spark, base)
    return g.groupBy("key").agg(
        sketches.distinct_estimate(F.coalesce(F.col("titleid"), F.lit(""))).alias("games_played_est"))


def player_activity_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per key: non-offline events split into games, media and apps, with the game share."""
    return activity_mix(jobs.split(spark, base))


def activity_mix(split: DataFrame) -> DataFrame:
    kind = F.col("title_type")
    return (split.groupBy("key").agg(F.count(F.lit(1)).alias("events"), _count_if(kind == "GAME").alias("game_events"),
                                     _count_if(kind == "MEDIA").alias("media_events"),
                                     _count_if(kind == "APP").alias("app_events"))
            .withColumn("game_share", F.col("game_events") / F.col("events")))


def new_title_adoption_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per (game title, UTC day): keys playing it for the first time."""
    firsts = games.first_sightings(jobs.game_presence(spark, base))
    return (firsts.groupBy("titleid", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_players")))


def inactive_players(spark: SparkSession, base: str) -> DataFrame:
    """Listed player keys with no non-offline presence in the last seven days of the data."""
    sp = _known_key(jobs.split(spark, base))
    last = sp.groupBy("key").agg(F.max("event_ts").alias("last_seen_ts"))
    end = sp.agg(F.max("event_ts")).scalar()
    gap = micros(end) - micros(F.col("last_seen_ts"))
    return (last.where(gap > F.lit(7 * US_PER_DAY))
            .select("key", "last_seen_ts", floor_div(gap, US_PER_DAY).alias("days_inactive")))


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each week's active listed keys that are active again the next week."""
    sp = _known_key(jobs.split(spark, base))
    active = sp.select("key", floor_div(micros(F.col("event_ts")), US_PER_WEEK).alias("wk")).distinct()
    nxt = active.select("key", (F.col("wk") - 1).alias("wk"), F.lit(1).alias("_again"))
    joined = active.join(nxt, on=["key", "wk"], how="left")
    return (joined.groupBy("wk").agg(F.count(F.lit(1)).alias("active"),
                                     F.count("_again").alias("retained"))
            .select(F.timestamp_micros(F.col("wk") * F.lit(US_PER_WEEK)).alias("week_start"),
                    F.col("active").cast("long"), F.col("retained").cast("long"),
                    (F.col("retained") / F.col("active")).alias("retention")))


def unknown_key_share(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of enriched presence: how much falls under the shared unknown key, and from how many users."""
    e = jobs.enriched(spark, base, keep_userid=True)
    unknown = F.col("key") == F.lit(UNKNOWN)
    return (e.groupBy(utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.when(unknown, 1).otherwise(0)).cast("long").alias("unknown_events"),
                 F.countDistinct(F.when(unknown, F.col("userid"))).alias("unknown_users"))
            .withColumn("unknown_share", F.col("unknown_events") / F.col("events")))


def hot_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per enriched key: its events, its busiest scan chunk and its share of all rows.

    Sizes the ordered scans: the busiest (key, chunk) is the largest window
    partition one task sorts, so ``peak_chunk_events`` guides the chunk length
    setting.  Uses the session's chunk length (one hour when unset).
    """
    chunk_us = scan_chunk_us(spark) or 7 * US_PER_DAY * 10_000
    e = jobs.enriched(spark, base)
    per_chunk = e.groupBy("key", chunk_of(F.col("record_ts"), chunk_us).alias("chunk")).agg(
        F.count(F.lit(1)).alias("n"))
    per_key = per_chunk.groupBy("key").agg(F.sum("n").alias("events"), F.max("n").alias("peak_chunk_events"),
                                          F.count(F.lit(1)).alias("chunks"))
    total = per_key.agg(F.sum("events")).scalar()
    return per_key.select("key", F.col("events").cast("long"), F.col("peak_chunk_events").cast("long"),
                          F.col("chunks").cast("long"), (F.col("events") / total).alias("share"))


def player_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per enriched key: events, last seen, distinct games, longest session, all-time score.

    Enriched presence is staged once and feeds the activity, game and session branches.
    """
    e = stage(jobs.enriched(spark, base), "enriched")
    base_rows = e.groupBy("key").agg(F.count(F.lit(1)).alias("events"), F.max("event_ts").alias("last_seen_ts"))
    game_rows = presence.split_activity(e).where(F.col("title_type") == "GAME")
    gp = games.count_distinct_games(game_rows)
    plausible = sessions.plausible_game_sessions(sessions.pair_sessions(e, chunk_us=scan_chunk_us(spark)))
    longest = sessions.longest_session(plausible).select("key", F.col("duration_s").alias("longest_s"))
    score = all_time_gamerscore(spark, base).select(F.col("gamertag").alias("key"), "score")
    return (base_rows.join(gp, on="key", how="left").join(longest, on="key", how="left")
            .join(score, on="key", how="left")
            .select("key", "events", "last_seen_ts",
                    F.coalesce(F.col("games_played"), F.lit(0)).cast("long").alias("games_played"),
                    "longest_s", "score"))


# ---- titles and data quality -----------------------------------------------------------------

def title_type_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every title id seen in valid presence with its type, events and distinct users."""
    d = jobs.decode_presence(spark, base).withColumn("titleid", F.coalesce(F.col("titleid"), F.lit("")))
    return (d.groupBy("titleid").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("userid").alias("users"))
            .select("titleid", title_type(F.col("titleid")).alias("title_type"), "events", "users"))


def title_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Title ids reported under more than one exact name, with the names and the first one seen."""
    d = jobs.decode_presence(spark, base).where(F.col("titleid").isNotNull() & F.col("titlename").isNotNull())
    names = d.select("titleid", "titlename").distinct()
    per = names.groupBy("titleid").agg(F.count(F.lit(1)).alias("variants"),
                                       F.sort_array(F.collect_list("titlename")).alias("names"))
    first = d.groupBy("titleid").agg(
        F.min_by("titlename", F.struct(micros(F.col("record_ts")), F.col("kafka_partition"),
                                       F.col("kafka_offset"))).alias("first_name"))
    return per.where(F.col("variants") >= 2).join(first, on="titleid").select(
        "titleid", F.col("variants").cast("long"), "names", "first_name")


def unknown_presence_users(spark: SparkSession, base: str) -> DataFrame:
    """User ids sending valid presence without any friend-list profile."""
    d = jobs.decode_presence(spark, base)
    missing = d.join(jobs.profiles(spark, base).select("userid"), on="userid", how="left_anti")
    return missing.groupBy("userid").agg(F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_ts"),
                                         F.max("event_ts").alias("last_ts"))


def presence_quality_by_partition(spark: SparkSession, base: str) -> DataFrame:
    """Per log partition: every delivered message accounted for as redelivered, invalid, stale,
    incomplete or enriched."""
    raw = logs.read_presence_log(spark, base)
    delivered = raw.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("delivered"), F.countDistinct("kafka_offset").alias("messages"),
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"))
    invalid = jobs.presence_quarantine(spark, base).groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("invalid"))
    marked = presence.mark_sequence(jobs.scan_input(spark, base), scan_chunk_us(spark)).where(~F.col("is_copy"))
    fates = marked.groupBy("kafka_partition").agg(
        F.sum(F.when(F.col("is_stale"), 1).otherwise(0)).alias("stale"),
        F.sum(F.when(~F.col("is_stale") & F.col("state").eqNullSafe("Online") & F.col("titleid").isNull(), 1)
              .otherwise(0)).alias("incomplete"),
        F.sum(F.when(~F.col("is_stale") & ~(F.col("state").eqNullSafe("Online") & F.col("titleid").isNull()), 1)
              .otherwise(0)).alias("enriched"))
    out = delivered.join(invalid, "kafka_partition", "left").join(fates, "kafka_partition", "left")
    return out.select("kafka_partition", _zero_if_null("delivered"), _zero_if_null("messages"),
                      (F.col("delivered") - F.col("messages")).cast("long").alias("redelivered"),
                      _zero_if_null("invalid"), _zero_if_null("stale"), _zero_if_null("incomplete"),
                      _zero_if_null("enriched"), "min_offset", "max_offset")


def ingest_delay_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of arrival: how far behind the event time valid presence reaches the log."""
    d = jobs.decode_presence(spark, base).withColumn(
        "_delay", micros(F.col("record_ts")) - micros(F.col("event_ts")))
    return (d.groupBy(truncate(F.col("record_ts"), US_PER_HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 (F.avg(F.col("_delay").cast("double")) / US_PER_SECOND).alias("mean_delay_s"),
                 (F.max("_delay").cast("double") / US_PER_SECOND).alias("max_delay_s"),
                 F.sum(F.when(F.col("_delay") > 3_600 * US_PER_SECOND, 1).otherwise(0)).cast("long")
                 .alias("behind_1h")))


def repeated_presence_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Payload texts logged under two or more offsets, with the first such message."""
    m = jobs.replay_presence_messages(spark, base).where(F.col("payload").isNotNull() & (F.col("payload") != ""))
    first = F.min(F.struct(micros(F.col("record_ts")), F.col("kafka_partition"), F.col("kafka_offset")))
    return (m.groupBy("payload").agg(F.count(F.lit(1)).alias("copies"), first.alias("_f"))
            .where(F.col("copies") >= 2)
            .select("payload", F.col("copies").cast("long"), F.col("_f.kafka_partition").alias("first_partition"),
                    F.col("_f.kafka_offset").alias("first_offset")))


def gamertag_renames(spark: SparkSession, base: str) -> DataFrame:
    """Users listed under more than one gamertag, tags in order of first appearance."""
    f = jobs.friend_list(spark, base).where(F.col("userid").isNotNull() & F.col("gamertag").isNotNull())
    firsts = f.groupBy("userid", "gamertag").agg(F.min(F.struct("fetched_at", "page_id", "position")).alias("_at"))
    tags = (firsts.groupBy("userid")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_at"), F.col("gamertag")))).alias("_t"))
            .where(F.size("_t") >= 2)
            .select("userid", F.transform("_t", lambda x: x["gamertag"]).alias("gamertags")))
    latest = jobs.profiles(spark, base).select("userid", F.col("gamertag").alias("latest_gamertag"))
    return tags.join(latest, on="userid", how="left")


# ---- achievements ------------------------------------------------------------------------------

def all_time_gamerscore(spark: SparkSession, base: str) -> DataFrame:
    """Per known player: all achievements (late ones included), total score, first and last unlock."""
    k = jobs.known_achievements_job(spark, base)
    return k.groupBy("gamertag").agg(F.count(F.lit(1)).alias("achievements"),
                                     F.sum(F.col("gamerscore").cast("long")).alias("score"),
                                     F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))


def player_rarity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per known player: achievements by rarity category and mean rarity score."""
    k = jobs.known_achievements_job(spark, base)
    rare = F.col("raritycategory").eqNullSafe("Rare")
    common = F.col("raritycategory").eqNullSafe("Common")
    return (k.groupBy("gamertag").agg(F.count(F.lit(1)).alias("achievements"), _count_if(rare).alias("rare"),
                                      _count_if(common).alias("common"), _count_if(~rare & ~common).alias("other"),
                                      F.avg(F.col("rarityscore").cast("double")).alias("mean_rarityscore"))
            .select("gamertag", "achievements", "rare", "common", "other",
                    (F.col("rare") / F.col("achievements")).alias("rare_share"), "mean_rarityscore"))


def weekly_title_achievements(spark: SparkSession, base: str) -> DataFrame:
    """Per (game name, week): counted achievements, distinct players, score and rare unlocks."""
    k = scores.with_week(scores.on_time(jobs.known_achievements_job(spark, base)))
    return k.groupBy("contentname", "week_start").agg(
        F.count(F.lit(1)).alias("achievements"), F.countDistinct("gamertag").alias("players"),
        F.sum(F.col("gamerscore").cast("long")).alias("score"),
        F.sum(F.when(F.col("raritycategory").eqNullSafe("Rare"), 1).otherwise(0)).cast("long").alias("rare"))


def weekly_league_table(spark: SparkSession, base: str) -> DataFrame:
    """Known players ranked by weekly score within each week; ties share a position."""
    w = stage(jobs.weekly_gamerscore_job(spark, base).where(F.col("score").isNotNull()), "weekly-scores")
    return ranking.competition_rank(w, "week_start", "score").select("week_start", "gamertag", "score", "position")


def league_position_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each player's league position against the week before (positive change = moved up)."""
    t = weekly_league_table(spark, base)
    prev = t.select(F.col("gamertag"), F.timestamp_micros(micros(F.col("week_start")) + US_PER_WEEK).alias("week_start"),
                    F.col("position").alias("previous_position"))
    return (t.join(prev, on=["gamertag", "week_start"], how="left")
            .select("week_start", "gamertag", "position", "previous_position",
                    (F.col("previous_position") - F.col("position")).alias("change")))


def unknown_achievement_tags(spark: SparkSession, base: str) -> DataFrame:
    """Achievement gamertags matching no listed player, flagged when they match after trim and lower-case."""
    listed = friends.listed_gamertags(jobs.friend_list(spark, base))
    d = jobs.valid_achievements(spark, base)
    unknown = d.join(listed, on="gamertag", how="left_anti")
    per = unknown.groupBy("gamertag").agg(F.count(F.lit(1)).alias("messages"),
                                          F.sum(F.col("gamerscore").cast("long")).alias("score"))
    near = listed.select(_trim_lower(F.col("gamertag")).alias("_n")).distinct().withColumn("_hit", F.lit(True))
    return (per.withColumn("_n", _trim_lower(F.col("gamertag"))).join(near, on="_n", how="left")
            .select("gamertag", "messages", "score", F.coalesce(F.col("_hit"), F.lit(False)).alias("near_match")))


# ---- wire form -----------------------------------------------------------------------------------

def encode_enriched_presence(spark: SparkSession, base: str) -> DataFrame:
    return wire.encode_enriched(jobs.enriched(spark, base))


def encode_play_sessions(spark: SparkSession, base: str) -> DataFrame:
    return wire.encode_sessions(jobs.play_sessions_job(spark, base))


def encode_game_counts(spark: SparkSession, base: str) -> DataFrame:
    return wire.encode_game_counts(jobs.games_played_job(spark, base))


def encode_weekly_scores(spark: SparkSession, base: str) -> DataFrame:
    return wire.encode_weekly_scores(jobs.weekly_gamerscore_job(spark, base))


def encode_longest_sessions(spark: SparkSession, base: str) -> DataFrame:
    return wire.encode_longest(jobs.longest_session_job(spark, base))
