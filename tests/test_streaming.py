"""The streaming stages, stopped midway and resumed from checkpoints, publish exactly the batch results."""

from pathlib import Path

from pyspark.sql import functions as F

from gamepulse.plans import jobs, jobs_sql, reports_sql
from gamepulse.sources import decode
from gamepulse.streaming import pipeline, stages
from tests.compare import assert_same, normalized


def _same(a, b):
    cols = sorted(b.columns)
    left = normalized([r.asDict(recursive=True) for r in a.select(*cols).collect()], cols)
    right = normalized([r.asDict(recursive=True) for r in b.select(*cols).collect()], cols)
    assert len(left) == len(right)
    assert left == right


def test_streams_resume_to_batch_results(spark, data_dir):
    base = f"{data_dir}/odd"
    layout = pipeline.prepare(spark, "test-stream")
    friend_list = pipeline.FriendList(spark, base, layout)
    stage_names = list(pipeline.PRESENCE_STAGES) + list(pipeline.ACHIEVEMENT_STAGES) + ["quarantine_counts", "overdue"]
    stage_names = ["friend_list", *stage_names]  # its tables are checked too
    pipeline.run(spark, base, layout, friend_list, stage_names, slices=3, interrupt_at=1)
    for name in ("enriched", "game_presence", "sessions", "game_counts", "longest_sessions", "weekly_scores"):
        # three slices, so a third micro-batch was still to come when the stage was stopped in its second
        assert len(list(Path(layout.checkpoint(name).removeprefix("file:"), "commits").glob("[0-9]*"))) >= 3

    _same(stages.read_output(spark, layout, "enriched"), jobs.enrich_presence_job(spark, base))
    split = jobs.split_presence_job(spark, base)
    for kind in ("GAME", "MEDIA", "APP"):
        _same(stages.read_output(spark, layout, f"{kind.lower()}_presence"),
              split.where(F.col("title_type") == kind))
    _same(stages.read_output(spark, layout, "sessions"), jobs.play_sessions_job(spark, base))
    implausible = jobs.implausible_sessions(spark, base)
    _same(stages.read_output(spark, layout, "implausible_sessions"), implausible)
    _same(stages.read_output(spark, layout, "game_counts"), jobs.games_played_job(spark, base))
    _same(stages.read_output(spark, layout, "longest_sessions"), jobs.longest_session_job(spark, base))
    _same(stages.read_output(spark, layout, "known_achievements"), jobs.known_achievements_job(spark, base))
    _same(stages.game_libraries(spark, layout), jobs.game_library(spark, base))
    _same(stages.read_output(spark, layout, "weekly_scores"), jobs.weekly_gamerscore_job(spark, base))
    assert jobs.late_achievements(spark, base).count() > 0
    for table, (_, keys, _) in stages.TABLES.items():
        rows = stages.read_output(spark, layout, table)
        assert rows.count() == rows.select(*keys).distinct().count() > 0
    _same(stages.open_sessions(spark, layout), jobs.open_sessions_at_end(spark, base))
    assert_same(stages.read_output(spark, layout, "overdue_sessions"), base, jobs_sql.OVERDUE_SESSIONS_SQL, "overdue sessions")
    batch_counts = (jobs.presence_quarantine(spark, base).select(F.lit("presence").alias("source"), "reason")
                    .unionByName(jobs.achievement_quarantine(spark, base).select(
                        F.lit("achievements").alias("source"), "reason"))
                    .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("messages")))
    _same(stages.read_output(spark, layout, "quarantine_counts"), batch_counts)
    _same(stages.read_output(spark, layout, "presence_quarantine"), jobs.presence_quarantine(spark, base))
    assert set(decode.QUARANTINE_COLUMNS) == set(stages.read_output(spark, layout, "achievement_quarantine").columns)


def test_isolated_stream_sessions_match_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    layout = pipeline.prepare(spark, "test-isolated")
    friend_list = pipeline.FriendList(spark, base, layout)
    pipeline.run(spark, base, layout, friend_list, ["enriched", "sessions"], isolate_unknown=True)
    _same(stages.read_output(spark, layout, "enriched"), jobs.enrich_presence_isolated(spark, base))
    _same(stages.read_output(spark, layout, "sessions"), jobs.sessions_isolated_unknown(spark, base))


def test_stream_weekly_totals_equal_batch_without_late_rows(spark, tmp_path):
    # Made-up achievement log in arrival order with no late rows, and a made-up friend list.
    import datetime as dt
    import json
    from gamepulse.sources import logs
    rows = []
    start = dt.datetime(2024, 1, 1)
    for i in range(240):
        tag = ["ada", "bo", "cy", "Ada"][i % 4]
        score = None if i % 17 == 0 else (i % 7) * 5
        payload = json.dumps({"gamertag": tag, "gamerscore": score, "contentname": "g"})
        rows.append((i % 2, 1000 + i, start + dt.timedelta(hours=3 * i), tag, payload))
    base = str(tmp_path)
    spark.createDataFrame(rows, logs.LOG_SCHEMA).write.parquet(f"{base}/achievement_log.parquet")
    spark.createDataFrame([], logs.LOG_SCHEMA).write.parquet(f"{base}/presence_log.parquet")
    people = [{"xuid": "1", "gamertag": "ada"}, {"xuid": "2", "gamertag": "bo"}, {"xuid": "3", "gamertag": "cy"}]
    spark.createDataFrame([(1, dt.datetime(2023, 12, 31), json.dumps({"people": people}))],
                          logs.FRIEND_PAGES_SCHEMA).write.parquet(f"{base}/friend_pages.parquet")
    layout = pipeline.prepare(spark, "test-weekly")
    friend_list = pipeline.FriendList(spark, base, layout)
    pipeline.run(spark, base, layout, friend_list, ["known", "weekly"], slices=4)
    _same(stages.read_output(spark, layout, "weekly_scores"), jobs.weekly_gamerscore_job(spark, base))
    assert jobs.late_achievements(spark, base).count() == 0


def test_final_league_and_streamed_totals(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    layout = pipeline.prepare(spark, "test-league")
    friend_list = pipeline.FriendList(spark, base, layout)
    pipeline.run(spark, base, layout, friend_list, ["known", "weekly"], slices=5, interrupt_at=3)
    league = stages.read_output(spark, layout, "final_league")
    assert league.select("week_start").distinct().count() > 1
    assert_same(league, base, reports_sql.FINAL_LEAGUE_SQL, "final league")
    _same(stages.read_output(spark, layout, "weekly_scores"), jobs.weekly_gamerscore_job(spark, base))


def test_overdue_sessions_are_reported_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    layout = pipeline.prepare(spark, "test-overdue")
    pipeline.run(spark, base, layout, pipeline.FriendList(spark, base, layout), ["enriched", "sessions", "overdue"], slices=4, interrupt_at=2)
    assert_same(stages.read_output(spark, layout, "overdue_sessions"), base, jobs_sql.OVERDUE_SESSIONS_SQL, "overdue sessions")
