"""Malformed and unusual input, made up for these tests, and other boundary cases."""

import datetime as dt

from gamepulse.functions.timefns import utc_day
from gamepulse.operators.graph import connected_components, pagerank
from gamepulse.sources.decode import with_achievement_fields, with_presence_fields
from gamepulse.sources.friends import load_friend_list

LOG = "kafka_partition int, kafka_offset long, record_ts timestamp, record_key string, payload string"
NOW = dt.datetime(2025, 2, 3)


def reasons(spark, add_fields, payloads):
    log = spark.createDataFrame([(0, i, NOW, None, p) for i, p in enumerate(payloads)], LOG)
    return [r for r in add_fields(log).orderBy("kafka_offset").collect()]


def test_only_whole_objects_are_messages(spark):
    good = '{"date":"2025-02-03T00:00:00Z","userid":"1"}'
    bad = [good + " junk", good + good, good + "," + good, f"[{good}]", good + ',"~end~"', good + ',"~end~"] junk', good + "] junk", good[:-1], '"a"', "{}],[{}"]
    assert {r.reason for r in reasons(spark, with_presence_fields, bad)} == {"malformed_json"}
    fine = [good, f" \n{good}\t", good[:-1] + ',"x":1,"x":2}', good[:-1] + ',"userid":"2"}']
    rows = reasons(spark, with_presence_fields, fine)
    assert [r.reason for r in rows] == [None] * 4 and rows[3].userid == "2"


def test_line_break_after_a_value_is_no_part_of_it(spark):
    row, = reasons(spark, with_presence_fields, ['{"date":"2025-02-03T00:00:00Z\\n","userid":"1"}'])
    assert row.reason == "bad_date"
    row, = reasons(spark, with_achievement_fields, ['{"gamertag":"a","gamerscore":"25\\n"}'])
    assert row.gamerscore is None


def test_one_bad_person_leaves_the_page(spark):
    body = '{"people":[{"xuid":"1","gamertag":"a"},7,null,{"xuid":"2"}]}'
    pages = spark.createDataFrame([(1, NOW, body), (2, NOW, body + "x"), (3, NOW, '{"people":{}}'), (4, NOW, None)],
                                  "page_id long, fetched_at timestamp, body string")
    got = {(r.page_id, r.position, r.userid, r.gamertag) for r in load_friend_list(pages).collect()}
    assert got == {(1, 0, "1", "a"), (1, 1, None, None), (1, 3, "2", None)}


def test_last_microsecond_of_a_far_day(spark):
    row = spark.sql("select timestamp_micros(9151315199999999) t").select(utc_day("t").alias("d")).first()
    assert row.d == dt.date(1970, 1, 1) + dt.timedelta(9151315199 // 86400)


def test_ranks_without_links(spark):
    checked = spark.createDataFrame([], "src string, dst string, weight long")
    assert pagerank(checked).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.range(700).selectExpr("id as src", "id + 1 as dst")
    found = connected_components(spark.range(701), edges).select("component").distinct().collect()
    assert [r.component for r in found] == [0]
