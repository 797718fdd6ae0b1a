"""Streams that continue from a batch job's state, and streams that follow a growing friend list."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamepulse.plans import jobs, streams, streams_sql
from gamepulse.sources import friends, logs
from gamepulse.streaming import backfill, pipeline, stages
from tests.compare import assert_same, normalized


def _same(a, b):
    cols = sorted(b.columns)
    left, right = (normalized([r.asDict(recursive=True) for r in df.select(*cols).collect()], cols) for df in (a, b))
    assert left == right


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_history_and_streams_together_equal_the_batch_jobs(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    layout = streams.backfilled_streams(spark, base)
    assert_same(backfill.phase_sizes(spark, layout), base, streams_sql.BACKFILL_PHASES_SQL, "phases")
    split = jobs.split_presence_job(spark, base)
    whole = {"enriched": jobs.enrich_presence_job(spark, base), "sessions": jobs.play_sessions_job(spark, base),
             "game_counts": jobs.games_played_job(spark, base), "longest_sessions": jobs.longest_session_job(spark, base)}
    whole |= {f"{t.lower()}_presence": split.where(F.col("title_type") == t) for t in ("GAME", "MEDIA", "APP")}
    for name, rows in whole.items():
        _same(backfill.whole_dataset(spark, layout, name), rows)
    _same(stages.open_sessions(spark, layout), jobs.open_sessions_at_end(spark, base))


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_messages_get_the_friend_list_of_their_time(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    assert_same(streams.stream_refreshed_friends(spark, base), base, streams_sql.REFRESHED_FRIENDS_SQL, "refreshed friends")


def test_running_streams_take_up_new_friends_and_names(spark, tmp_path):
    # made-up logs of one message an hour, and made-up friend lists fetched in between
    start, base = dt.datetime(2024, 1, 1), str(tmp_path)
    at = [start + dt.timedelta(hours=i) for i in range(12)]
    seen = [(0, i, t, "7", json.dumps({"userid": "7", "state": "Online", "titleid": "9", "titlename": "g",
                                       "date": t.isoformat() + "Z"})) for i, t in enumerate(at)]
    earned = [(0, i, t, "ada", json.dumps({"gamertag": "ada" if i % 2 else "bo", "gamerscore": 5})) for i, t in enumerate(at)]
    spark.createDataFrame(seen, logs.LOG_SCHEMA).write.parquet(f"{base}/presence_log.parquet")
    spark.createDataFrame(earned, logs.LOG_SCHEMA).write.parquet(f"{base}/achievement_log.parquet")
    fetches = [(1, at[3], [("7", "ada")]), (2, at[6], [("7", "ada"), ("8", "x")]), (3, at[8], [("8", "x")]), (4, at[9], [("7", "bo")])]
    pages = [(page, t, json.dumps({"people": [{"xuid": u, "gamertag": g} for u, g in people]})) for page, t, people in fetches]
    spark.createDataFrame(pages, logs.FRIEND_PAGES_SCHEMA).write.parquet(f"{base}/friend_pages.parquet")

    layout = pipeline.prepare(spark, "test-refreshed")
    pipeline.run(spark, base, layout, None, ["friend_list", "enriched", "split", "known"], slices=2)
    for name in ("enriched", "game_presence"):
        keys = [r.key for r in stages.read_output(spark, layout, name).orderBy("kafka_offset").collect()]
        assert keys == ["unknown"] * 3 + ["ada"] * 6 + ["bo"] * 3
    known = stages.read_output(spark, layout, "known_achievements").orderBy("kafka_offset").collect()
    assert [(r.kafka_offset, r.gamertag) for r in known] == [(3, "ada"), (5, "ada"), (7, "ada"), (9, "ada"), (10, "bo"), (11, "ada")]
    # the unchanged listing of the second fetch is no version of its own
    assert layout.table("profile_versions").read(spark).where("userid = '7'").count() == 2


def test_page_that_follows_in_the_same_fetch_replaces_the_version(spark, tmp_path):
    # made-up listings of one person
    def listing(page, hour, tag):
        return (page, 0, dt.datetime(2024, 1, 1, hour), "7", "d", "r", "p", tag)

    schema = "page_id long, position int, fetched_at timestamp, userid string, display_name string, real_name string, " \
             "profile_pic_url string, gamertag string"
    listed = spark.createDataFrame([listing(1, 1, "a"), listing(2, 5, "b"), listing(3, 5, "a"), listing(4, 6, "c")], schema)
    periods = friends.with_periods(friends.changed_profiles(friends.last_of_each_fetch(listed))).orderBy("valid_from").collect()
    assert [(r.gamertag, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in periods] == [("a", 1, 6), ("c", 6, None)]
