"""Hand-built presence and achievement sequences with known outcomes.

All rows here are made up for the tests: user ids 1 and 2 are listed as 'ada'
and 'bo'; 8 and 9 are not listed.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import games, presence, scores, sessions
from gamepulse.sources import decode, friends, logs

DAY = dt.datetime(2024, 1, 1)
PEOPLE = [{"xuid": "1", "displayName": "Ada", "realName": "Ada Example", "displayPicRaw": "p1", "gamertag": "ada"},
          {"xuid": "2", "displayName": "Bo", "realName": None, "displayPicRaw": "p2", "gamertag": "bo"}]


def _ts(hms: str) -> dt.datetime:
    parts = hms.split(":")
    h, m = int(parts[0]), int(parts[1])
    s = float(parts[2]) if len(parts) > 2 else 0.0
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def _iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "") + "Z"


def presence_log(spark, events):
    """events: (userid, time, state, titleid) in arrival order; arrival one second apart."""
    rows = []
    for i, (uid, hms, state, tid) in enumerate(events):
        payload = json.dumps({"date": _iso(_ts(hms)), "userid": uid, "state": state, "titleid": tid,
                              "titlename": None if tid is None else f"Title {tid}"})
        rows.append((0, 100 + i, dt.datetime(2024, 2, 1) + dt.timedelta(seconds=i), uid, payload))
    return spark.createDataFrame(rows, logs.LOG_SCHEMA)


def profiles(spark, people=PEOPLE):
    pages = spark.createDataFrame([(1, dt.datetime(2023, 12, 31), json.dumps({"people": people}))],
                                  logs.FRIEND_PAGES_SCHEMA)
    return friends.latest_user_profiles(friends.load_friend_list(pages))


def run_sessions(spark, events, chunk_us):
    enriched = presence.enriched_presence(decode.decode_presence(presence_log(spark, events)), profiles(spark),
                                          chunk_us=chunk_us)
    closed = sessions.pair_sessions(enriched, chunk_us=chunk_us)
    kept = sessions.plausible_game_sessions(closed)
    got = sorted((r["key"], r["start_ts"], r["titleid"], r["duration_s"]) for r in kept.collect())
    counts = sorted((r["key"], r["games_played"]) for r in
                    games.count_distinct_games(presence.split_activity(enriched).where(
                        F.col("title_type") == "GAME")).collect())
    return got, counts


CASES = {
    "start_stop": ([("1", "10:00", "Online", "g1"), ("1", "11:00", "Offline", None)],
                   [("ada", "10:00", "g1", 3600)], [("ada", 1)]),
    "switch_and_away_with_title": ([("1", "10:00", "Online", "g1"), ("1", "10:30", "Online", "g2"),
                                    ("1", "12:00", "Away", "g2")],
                                   [("ada", "10:00", "g1", 1800), ("ada", "10:30", "g2", 5400)], [("ada", 2)]),
    "repeat_keeps_first_start": ([("1", "10:00", "Online", "g1"), ("1", "10:20", "Online", "g1"),
                                  ("1", "11:00", "Offline", None)], [("ada", "10:00", "g1", 3600)], [("ada", 1)]),
    "stray_stop_and_unclosed": ([("1", "09:00", "Offline", None), ("1", "10:00", "Online", "g1")], [], [("ada", 1)]),
    "just_under_cap": ([("1", "00:00", "Online", "g1"), ("1", "08:59:59.999", "Offline", None)],
                       [("ada", "00:00", "g1", 32399)], [("ada", 1)]),
    "at_cap_next_opens": ([("1", "00:00", "Online", "g1"), ("1", "09:00", "Online", "g2"),
                           ("1", "09:10", "Offline", None)], [("ada", "09:00", "g2", 600)], [("ada", 2)]),
    "two_stale_running_max": ([("1", "10:00", "Online", "g1"), ("1", "08:00", "Online", "g2"),
                               ("1", "09:00", "Online", "g3"), ("1", "11:00", "Offline", None)],
                              [("ada", "10:00", "g1", 3600)], [("ada", 1)]),
    "equal_times_pass": ([("1", "10:00", "Online", "g1"), ("1", "10:00", "Offline", None)],
                         [("ada", "10:00", "g1", 0)], [("ada", 1)]),
    "incomplete_raises_mark": ([("1", "10:00", "Online", "g1"), ("1", "12:00", "Online", None),
                                ("1", "11:00", "Offline", None), ("1", "13:00", "Offline", None)],
                               [("ada", "10:00", "g1", 10800)], [("ada", 1)]),
    "media_closes_game": ([("1", "10:00", "Online", "g1"), ("1", "10:15", "Online", "327370029"),
                           ("1", "12:00", "Offline", None)], [("ada", "10:00", "g1", 900)], [("ada", 1)]),
    "empty_title_is_game": ([("1", "10:00", "Busy", None), ("1", "10:05", "Offline", None)],
                            [("ada", "10:00", "", 300)], [("ada", 1)]),
    "null_state_is_active": ([("1", "10:00", None, None), ("1", "10:05", "Offline", None)],
                             [("ada", "10:00", "", 300)], [("ada", 1)]),
    "unknown_users_share_state": ([("8", "10:00", "Online", "g1"), ("9", "09:00", "Offline", None)],
                                  [("unknown", "10:00", "g1", -3600)], [("unknown", 1)]),
    "subtract_then_floor": ([("1", "10:00:00.900", "Online", "g1"), ("1", "10:00:02.100", "Offline", None)],
                            [("ada", "10:00:00.900", "g1", 1)], [("ada", 1)]),
    "known_users_independent": ([("1", "10:00", "Online", "g1"), ("2", "09:00", "Online", "g1"),
                                 ("2", "09:30", "Offline", None), ("1", "11:00", "Offline", None)],
                                [("ada", "10:00", "g1", 3600), ("bo", "09:00", "g1", 1800)],
                                [("ada", 1), ("bo", 1)]),
}


@pytest.mark.parametrize("chunk_us", [None, 1_000_000], ids=["whole-key", "one-second-chunks"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_session_cases(spark, case, chunk_us):
    events, want_sessions, want_counts = CASES[case]
    got, counts = run_sessions(spark, events, chunk_us)
    assert got == sorted((k, _ts(t), tid, secs) for k, t, tid, secs in want_sessions)
    assert counts == sorted(want_counts)


def test_presence_quarantine_reasons(spark):
    # Deliberately malformed payloads, made up for the test.
    payloads = {
        1: None, 2: "", 3: "   ", 4: "{bad", 5: "[1, 2]",
        6: '{"userid":"1"}', 7: '{"date":null,"userid":"1"}',
        8: '{"date":"x","userid":"1"}', 9: '{"date":"02/11/2025 10:00","userid":"1"}',
        10: '{"date":"2025-02-11T10:00:00","userid":"1"}', 11: '{"date":"2025-02-11T10:00:00+01:00","userid":"1"}',
        12: '{"date":5,"userid":"1"}', 13: '{"date":"2025-02-11T10:00:00Z"}',
        14: '{"date":"2025-02-11T10:00:00Z","userid":""}', 15: '{"date":"2025-02-11T10:00:00Z","userid":7}',
        16: '{"date":"2025-02-11T10:00:00Z","userid":"1","titleid":123}',
        17: '{"date":"2025-02-11T10:00:00.123456789Z","userid":"1","state":"Online","titleid":"g","extra":{"a":1}}',
        18: '{"date":"2025-02-30T10:00:00Z","userid":"1"}',
    }
    rows = [(0, off, dt.datetime(2025, 2, 11), None, p) for off, p in payloads.items()]
    log = spark.createDataFrame(rows, logs.LOG_SCHEMA)
    reasons = {r["kafka_offset"]: r["reason"] for r in decode.presence_quarantine(log).collect()}
    assert reasons == {1: "null_payload", 2: "empty_payload", 3: "empty_payload", 4: "malformed_json",
                       5: "malformed_json", 6: "missing_date", 7: "missing_date", 8: "bad_date", 9: "bad_date",
                       10: "bad_date", 11: "bad_date", 12: "bad_date", 13: "missing_userid",
                       14: "missing_userid", 15: "bad_field", 16: "bad_field", 18: "bad_date"}
    ok = decode.decode_presence(log).collect()
    assert [r["kafka_offset"] for r in ok] == [17]
    assert ok[0]["event_ts"] == dt.datetime(2025, 2, 11, 10, 0, 0, 123456)


def test_achievement_scores_and_reasons(spark):
    # Made-up achievement payloads.
    payloads = {
        1: '{"gamertag":"ada","gamerscore":25}', 2: '{"gamertag":"ada","gamerscore":"25"}',
        3: '{"gamertag":"ada","gamerscore":25.0}', 4: '{"gamertag":"ada","gamerscore":3000000000}',
        5: '{"gamertag":"ada","gamerscore":"-5"}', 6: '{"gamertag":"ada"}', 7: '{"gamertag":null}',
        8: '{"gamertag":5}', 9: "[]", 10: None, 11: '{"gamertag":"ada","gamerscore":"0025","name":7}',
    }
    rows = [(0, off, dt.datetime(2025, 2, 11), None, p) for off, p in payloads.items()]
    log = spark.createDataFrame(rows, logs.LOG_SCHEMA)
    got = {r["kafka_offset"]: (r["gamerscore"], r["name"]) for r in decode.decode_achievements(log).collect()}
    assert got == {1: (25, None), 2: (25, None), 3: (None, None), 4: (None, None), 5: (None, None),
                   6: (None, None), 11: (25, None)}
    reasons = {r["kafka_offset"]: r["reason"] for r in decode.achievement_quarantine(log).collect()}
    assert reasons == {7: "missing_gamertag", 8: "missing_gamertag", 9: "malformed_json", 10: "null_payload"}


def test_weekly_lateness(spark):
    # Made-up achievements in arrival order within one log partition.
    rows = [(1, "2024-01-02 12:00:00", "ada", 10), (2, "2024-01-20 00:00:00", "Ada", 99),
            (3, "2024-01-03 23:59:59", "ada", 20), (4, "2024-01-04 00:00:00", "bo", 5),
            (5, "2024-01-03 10:00:00", "ada", 40), (6, "2024-01-09 00:00:00", "bo", 15),
            (7, "2024-01-05 00:00:00", "bo", 25)]
    df = spark.createDataFrame(
        [(0, off, dt.datetime.fromisoformat(ts), tag, score) for off, ts, tag, score in rows],
        "kafka_partition int, kafka_offset long, record_ts timestamp, gamertag string, gamerscore int")
    listed = spark.createDataFrame([("ada",), ("bo",)], "gamertag string")
    known = scores.keep_known_users(df, listed)
    late = sorted(r["kafka_offset"] for r in scores.mark_late(known).where("is_late").collect())
    assert late == [5]
    timed = scores.with_stream_time(scores.with_week(known), offset_chunk=2)
    assert sorted(r["kafka_offset"] for r in timed.where(F.col("stream_ts") >= F.col("week_end")).collect()) == [5]
    totals = {(r["gamertag"], r["week_start"].date().isoformat()): r["score"]
              for r in scores.weekly_totals(scores.on_time(known)).collect()}
    assert totals == {("ada", "2023-12-28"): 30, ("bo", "2024-01-04"): 45}


def test_latest_profile_wins_whole_and_semi_join_uses_all_tags(spark):
    pages = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 1), json.dumps({"people": [{"xuid": "1", "gamertag": "old", "realName": "R"}]})),
        (2, dt.datetime(2025, 1, 15), json.dumps({"people": [None, {"xuid": "1", "gamertag": "ada"}]})),
        (3, dt.datetime(2025, 1, 16), None), (4, dt.datetime(2025, 1, 16), "{}"),
        (5, dt.datetime(2025, 1, 16), '{"people":null}'), (6, dt.datetime(2025, 1, 16), '{"error":"x"}'),
    ], logs.FRIEND_PAGES_SCHEMA)
    fl = friends.load_friend_list(pages)
    assert sorted((r["page_id"], r["position"]) for r in fl.collect()) == [(1, 0), (2, 1)]
    prof = friends.latest_user_profiles(fl).collect()
    assert [(p["userid"], p["gamertag"], p["real_name"]) for p in prof] == [("1", "ada", None)]
    assert sorted(r["gamertag"] for r in friends.listed_gamertags(fl).collect()) == ["ada", "old"]
