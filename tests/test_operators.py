"""Operator properties: chunked scans equal plain scans, wire round trips, sketch and graph accuracy, plan shape."""

import datetime as dt
import json
import random

import numpy as np
from pyspark.sql import functions as F

from gamepulse.operators import graph, intervals, ranking, scan, sketches, sessions
from gamepulse.plans import jobs
from gamepulse.sources import wire


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        ts = dt.datetime(2025, 2, 3) + dt.timedelta(seconds=rnd.randint(0, 3 * 86400))
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        act = None if rnd.random() < 0.3 else rnd.choice(["a", "b", "c"])
        rows.append((key, ts, i, val, act))
    return spark.createDataFrame(rows, "key string, ts timestamp, seq long, val int, act string")


def test_chunked_scans_equal_whole_key_scans(spark):
    df = _events(spark).withColumn("_chunk", F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("long"))
    order = ["ts", "seq"]
    for kind in ("max", "min", "sum"):
        for inclusive in (False, True):
            a = scan.prefix_aggregate(df, ["key"], order, F.col("val"), kind, "out", inclusive=inclusive,
                                      chunk="_chunk")
            b = scan.prefix_aggregate(df, ["key"], order, F.col("val"), kind, "out", inclusive=inclusive)
            assert sorted(a.select("seq", "out").collect()) == sorted(b.select("seq", "out").collect())
    a = scan.previous_row(df, ["key"], order, F.col("act"), "prev", chunk="_chunk").select("seq", "prev")
    b = scan.previous_row(df, ["key"], order, F.col("act"), "prev").select("seq", "prev")
    assert sorted(a.collect()) == sorted(b.collect())
    marker = F.when(F.col("act") == "a", F.col("seq"))
    a = scan.next_marked_row(df, ["key"], order, marker, "nxt", chunk="_chunk").select("seq", "nxt")
    b = scan.next_marked_row(df, ["key"], order, marker, "nxt").select("seq", "nxt")
    assert sorted(a.collect()) == sorted(b.collect())


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(w, f"p{i}", rnd.randint(0, 20)) for w in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "week int, gamertag string, score long")
    got = {(r["week"], r["gamertag"]): r["position"]
           for r in ranking.competition_rank(df, "week", "score", score_chunk=4).collect()}
    for w, g, s in rows:
        assert got[(w, g)] == 1 + sum(1 for w2, _, s2 in rows if w2 == w and s2 > s)


def test_peak_concurrency_matches_sweep(spark):
    rnd = random.Random(5)
    base = dt.datetime(2025, 2, 3)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(minutes=rnd.randint(0, 3000))
        rows.append((rnd.choice(["x", "y"]), start, start + dt.timedelta(minutes=rnd.randint(1, 240))))
    df = spark.createDataFrame(rows, "titleid string, start_ts timestamp, end_ts timestamp")
    got = {r["titleid"]: (r["peak"], r["peak_ts"]) for r in intervals.peak_concurrency(df, "titleid").collect()}
    for title in ("x", "y"):
        spans = [(s, e) for t, s, e in rows if t == title]
        best = max(((sum(1 for s2, e2 in spans if s2 <= s < e2), -s.timestamp(), s) for s, _ in spans))
        assert got[title] == (best[0], best[2])


def test_count_within_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 2, 3)
    spans, events = [], []
    for i in range(80):
        s = base + dt.timedelta(minutes=rnd.randint(0, 2000))
        spans.append((i, rnd.choice("ab"), s, s + dt.timedelta(minutes=rnd.randint(-5, 400))))
    for j in range(400):
        events.append((rnd.choice("ab"), base + dt.timedelta(minutes=rnd.randint(0, 2400)), rnd.randint(0, 9)))
    sdf = spark.createDataFrame(spans, "id int, key string, start_ts timestamp, end_ts timestamp")
    edf = spark.createDataFrame(events, "gamertag string, record_ts timestamp, score int")
    got = {r["id"]: (r["matches"], r["total"])
           for r in intervals.count_within(sdf, ["id"], "key", edf, "gamertag", "record_ts", "score").collect()}
    for i, k, s, e in spans:
        hits = [v for g, t, v in events if g == k and s <= t < e]
        assert got[i] == (len(hits), sum(hits))


def test_heavy_hitters_find_every_frequent_item(spark):
    rnd = random.Random(2)
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(300)] + \
            [f"cold{rnd.randint(0, 5000)}" for _ in range(10000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "titleid string").repartition(6)
    n = len(items)
    got = {r["item"]: r["est"] for r in sketches.heavy_hitters(df, "titleid").collect()}
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    for item, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert item in got
        if cnt < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_distinct_estimate_is_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7).alias("g"), (F.col("id") % 2500).alias("v"))
    for r in df.groupBy("g").agg(sketches.distinct_estimate(F.col("v")).alias("e")).collect():
        assert abs(r["e"] - 2500) <= 0.05 * 2500


def test_connected_components_match_union_find(spark):
    rnd = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    ndf = spark.createDataFrame([(v,) for v in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in graph.connected_components(ndf, edf).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark):
    rnd = np.random.default_rng(1)
    edges = [(f"t{a}", f"t{b}", int(rnd.integers(1, 5))) for a, b in rnd.integers(0, 15, size=(40, 2)) if a != b]
    edges.append(("x", "sink", 2))
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["id"]: r["rank"] for r in graph.pagerank(df).collect()}
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = 0.85 * w[i] / out[i] + 0.15 / n if out[i] > 0 else 1.0 / n
    vals, vecs = np.linalg.eig(m)
    r = np.real(vecs[:, np.argmax(np.real(vals))])
    r = r / r.sum()
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in names:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(node):
        computed.add(1)
        return node

    edges = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 1)], "src string, dst string, weight long")
    assert graph.pagerank(edges.withColumn("src", counted("src"))).count() == 3
    assert computed.value == 3


def test_wire_values_round_trip(spark, data_dir):
    base = f"{data_dir}/odd"
    sess = jobs.play_sessions_job(spark, base)
    enc = wire.encode_sessions(sess)
    pairs = sess.join(enc, on=["close_partition", "close_offset"]).collect()
    assert pairs
    for r in pairs:
        value = json.loads(r["value"])
        assert r["message_key"] == r["key"]
        assert value["duration"] == r["duration_s"]
        assert dt.datetime.fromisoformat(value["startDate"].replace("Z", "")) == r["start_ts"]
        assert dt.datetime.fromisoformat(value["endDate"].replace("Z", "")) == r["end_ts"]
        assert value.get("realName") == r["real_name"] and ("realName" in value) == (r["real_name"] is not None)
        assert value.get("titlename") == r["titlename"]
        assert " " not in r["value"].replace(r["titlename"] or "", "").replace(r["gamertag"] or "", "") \
            .replace(r["real_name"] or "", "").replace(r["key"] or "", "")
    counts = spark.createDataFrame([("a", 258), ("b", 1)], "key string, games_played long")
    assert sorted((r["message_key"], r["value_hex"]) for r in wire.encode_game_counts(counts).collect()) == \
        [("a", "00000102"), ("b", "00000001")]


def test_core_plans_stay_in_the_jvm(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for q in (jobs.play_sessions_job, jobs.longest_session_job, jobs.weekly_gamerscore_job,
              jobs.games_played_job):
        plan = q(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_daily_active_estimates_within_bounds(spark, data_dir):
    from gamepulse.plans import reports
    base = f"{data_dir}/sf0.01"
    exact = {r["day"]: r["active_keys"] for r in reports.daily_active_players(spark, base).collect()}
    est = {r["day"]: r["active_keys_est"] for r in reports.approx_daily_active_players(spark, base).collect()}
    assert set(exact) == set(est)
    close = 0
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(2, 0.05 * n)
        close += abs(est[day] - n) <= max(1, 0.02 * n)
    assert close >= 0.95 * len(exact)


def test_games_played_estimates_within_bounds(spark, data_dir):
    from gamepulse.plans import jobs, reports
    base = f"{data_dir}/sf0.01"
    exact = {r["key"]: r["games_played"] for r in jobs.games_played_job(spark, base).collect()}
    est = {r["key"]: r["games_played_est"] for r in reports.approx_games_played(spark, base).collect()}
    assert set(exact) == set(est)
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(2, 0.15 * n)


def test_session_quantiles_within_rank_error(spark, data_dir):
    import math
    from gamepulse.plans import jobs, reports
    base = f"{data_dir}/sf0.01"
    durations = {}
    for r in jobs.play_sessions_job(spark, base).select("titleid", "duration_s").collect():
        durations.setdefault(r["titleid"], []).append(r["duration_s"])
    for r in reports.session_duration_quantiles(spark, base).collect():
        values = sorted(durations[r["titleid"]])
        n = len(values)
        assert r["sessions"] == n
        for q, got in ((0.5, r["p50_s"]), (0.9, r["p90_s"]), (0.99, r["p99_s"])):
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            ok = [values[i - 1] for i in range(1, n + 1) if abs(i - target) <= slack]
            assert got in ok


def test_co_play_groups_match_pairwise_union_find(spark, data_dir):
    from gamepulse.plans import jobs, reports
    base = f"{data_dir}/odd"
    sess = [r for r in jobs.play_sessions_job(spark, base).collect() if r["key"] != "unknown"]
    keys = sorted({r["key"] for r in sess})
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k
    by_title = {}
    for r in sess:
        if r["titleid"] != "":
            by_title.setdefault(r["titleid"], []).append(r)
    for rows in by_title.values():
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if a["key"] != b["key"] and max(a["start_ts"], b["start_ts"]) < min(a["end_ts"], b["end_ts"]):
                    ra, rb = find(a["key"]), find(b["key"])
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    got = {r["key"]: (r["group_id"], r["group_size"]) for r in reports.co_play_groups(spark, base).collect()}
    assert got == want


def test_title_switch_rank_solves_the_rank_equation(spark, data_dir):
    from gamepulse.plans import reports
    base = f"{data_dir}/sf0.001"
    edges = [(r["from_titleid"], r["to_titleid"], r["switches"]) for r in reports.title_switches(spark, base).collect()]
    got = {r["titleid"]: r["rank"] for r in reports.title_switch_rank(spark, base).collect()}
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    assert sorted(got) == names
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    r = np.array([got[v] for v in names])
    flow = np.zeros(n)
    for i in range(n):
        if out[i] > 0:
            flow += r[i] * w[i] / out[i]
    rhs = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert abs(r.sum() - 1) < 1e-9
    assert np.max(np.abs(rhs - r)) < 1e-9


def test_sessions_of_small_keys_need_no_summaries(spark):
    # made-up presence of 100 keys with two events each, an hour apart
    rows = spark.range(200).selectExpr(
        "0 as kafka_partition", "id as kafka_offset", "timestamp_seconds(id * 36) as record_ts", "timestamp_seconds(id * 36) as event_ts",
        "string(id % 100) as key", "'g' as gamertag", "'r' as real_name", "'p' as profile_pic_url", "'Online' as state",
        "string(id) as titleid", "'t' as titlename")
    closed = sessions.pair_sessions(rows)
    assert closed.count() == 100
    assert "Join" not in closed._jdf.queryExecution().optimizedPlan().toString()
