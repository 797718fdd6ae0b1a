"""Session pairing across micro-batches, and bounds on what one of them holds."""

import datetime as dt

from pyspark.sql import functions as F

from gamepulse.operators import presence, sessions
from gamepulse.operators.scan import scan_by_load
from gamepulse.sources import replay
from gamepulse.streaming import pipeline, stages
from gamepulse.streaming.tables import KeyedTable

START = dt.datetime(2024, 5, 1)


def event(partition, offset, seconds, state, title="9", key="unknown"):
    """Made-up enriched presence ``seconds`` after START."""
    at = START + dt.timedelta(seconds=seconds)
    return (partition, offset, at, at, key, "g", "r", "p", state, title, "t")


def batch_of(spark, events):
    return spark.createDataFrame(events, stages.ENRICHED_SCHEMA)


def open_table(path):
    schema, keys, _ = stages.TABLES["open_sessions"]
    return KeyedTable(str(path), schema, keys, buckets=2)


def test_event_of_a_slower_partition_closes_the_session(spark, tmp_path):
    table = open_table(tmp_path / "open")
    closed, changes = stages.continue_sessions(batch_of(spark, [event(1, 5, 2000, "Online")]), table.read(spark))
    assert closed.count() == 0
    table.upsert(changes, 0)
    closed, changes = stages.continue_sessions(batch_of(spark, [event(2, 5, 1999, "Offline")]), table.read(spark))
    assert [(r.close_partition, r.duration_s) for r in closed.collect()] == [(2, -1)]
    table.upsert(changes, 1)
    assert [r.titleid for r in table.read(spark).collect()] == [None]


def test_one_busy_key_is_paired_in_several_tasks(spark, tmp_path):
    # one key that changes its title with every second event, delivered in three micro-batches
    events = [event(i % 2, i, 600 * i, "Offline" if i % 11 == 0 else "Online", str(i // 2)) for i in range(120)]
    whole = sessions.pair_sessions(batch_of(spark, events))
    table, found = open_table(tmp_path / "open"), []
    for n, at in enumerate((0, 50, 51)):
        part = batch_of(spark, events[at:(50, 51, 120)[n]])
        closed, changes = stages.continue_sessions(part, table.matching(part))
        found += closed.collect()
        table.upsert(changes, n)
    assert sorted(found, key=str) == sorted(whole.collect(), key=str)
    left = [r.asDict() for r in table.read(spark).where("titleid is not null").drop("opened_ts", "profile_pic_url").collect()]
    assert left == [r.asDict() for r in sessions.open_sessions(batch_of(spark, events)).select(*left[0]).collect()]
    # the rows of the key are dealt out by hour
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    marked = sessions.mark_closings(batch_of(spark, events)).select(F.spark_partition_id().alias("task"))
    tasks = marked.distinct().count()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 3


def test_marks_of_one_busy_user_carry_over_and_its_rows_are_scanned_in_several_tasks(spark):
    # made-up valid presence of one user on two log partitions; every seventh event is older than those before
    def seen(i):
        return (i % 2, i, START + dt.timedelta(minutes=10 * i), "u", START + dt.timedelta(minutes=10 * i - (35 if i % 7 == 0 else 0)),
                "u", "Online", "9", "t")

    schema = ("kafka_partition int, kafka_offset long, record_ts timestamp, record_key string, event_ts timestamp, userid string, "
              "state string, titleid string, titlename string")
    events = [seen(i) for i in range(120)]
    whole = presence.in_sequence(spark.createDataFrame(events, schema))
    marks, found = stages.sequence_marks(whole.limit(0)), []
    for start, end in ((0, 50), (40, 77), (77, 120)):  # ten messages come twice
        kept, marks = stages.continue_sequence(spark.createDataFrame(events[start:end], schema), marks)
        found += [r.kafka_offset for r in kept.collect()]
        marks = spark.createDataFrame(marks.collect(), marks.schema)
    assert sorted(found) == sorted(r.kafka_offset for r in whole.collect())
    assert len(found) < 120
    assert sorted(r.last_offset for r in marks.collect()) == [118, 119]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    kept, _ = stages.continue_sequence(spark.createDataFrame(events, schema), marks.limit(0))
    tasks = kept.select(F.spark_partition_id().alias("task")).distinct().count()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 3


def test_sessions_read_a_micro_batch_from_its_files_and_not_from_a_copy(spark, tmp_path, monkeypatch):
    layout, frame, copied = stages.Layout(str(tmp_path), "", "", buckets=2), type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: copied.append(df.columns) or persist(df, *level))
    batch_of(spark, [event(0, 1, 0, "Online"), event(0, 2, 60, "Offline")]).write.parquet(layout.out("enriched"))
    pipeline.run_stage(spark, layout, "sessions", None)
    assert [r.duration_s for r in stages.read_output(spark, layout, "sessions").collect()] == [60]
    assert copied and stages.ENRICHED_SCHEMA.names not in copied


def test_slices_are_delivered_in_equal_files(spark, tmp_path):
    log = spark.range(0, 8000, 1, 8).selectExpr("0 as kafka_partition", "id as kafka_offset")
    replay.deliver(log.where("kafka_offset < 1000"), str(tmp_path / "in"))  # all from one of the log's parts
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "in")).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == spark.sparkContext.defaultParallelism


def test_slices_grow_in_number_and_not_in_size(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(pipeline, "SLICE_ROWS", 100)
    assert pipeline.slice_count(spark.range(50)) == 3
    assert pipeline.slice_count(spark.range(50), spark.range(1000 * cores + 1)) == 11
    spark.conf.set(pipeline.SLICE_ROWS_CONF, "200")
    assert pipeline.slice_count(spark.range(1000 * cores)) == 5
    spark.conf.unset(pipeline.SLICE_ROWS_CONF)


def test_slices_by_offset_hold_every_message_once_and_in_order(spark):
    log = spark.createDataFrame([(p, o) for p in (0, 3, 7) for o in range(5, 5 + 9 * p + 1)] * 2, "kafka_partition int, kafka_offset long")
    slices = [[tuple(r) for r in part.collect()] for part in replay.slices_by_offset(log, 4)]
    assert sorted(sum(slices, [])) == sorted(tuple(r) for r in log.collect())
    for early, late in zip(slices, slices[1:]):
        assert all(a[1] < b[1] for a in early for b in late if a[0] == b[0])


def test_only_busy_keys_are_cut_into_chunks(spark):
    # one key with most of the events among many with two each
    events = [event(0, i, 60 * i, "Online", str(i), "busy") for i in range(400)]
    events += [event(1, i, 60 * i, "Online", str(i), f"k{i % 200}") for i in range(400)]
    rows, calls = batch_of(spark, events), []

    def mark(part, chunk_us):
        calls.append((chunk_us, part.select("key").distinct().count()))
        return sessions.mark_closings(part, chunk_us=chunk_us)

    found = scan_by_load(rows, "key", sessions.DEFAULT_CHUNK_US, mark)
    assert calls == [(None, 200), (sessions.DEFAULT_CHUNK_US, 1)]
    whole = sessions.mark_closings(rows, chunk_us=None)
    assert sorted(found.select(whole.columns).collect(), key=str) == sorted(whole.collect(), key=str)


def test_session_stage_leaves_nothing_cached(spark, tmp_path):
    layout = pipeline.layout_at(str(tmp_path))
    batch_of(spark, [event(0, 1, 0, "Online"), event(0, 2, 60, "Offline")]).write.parquet(f"{layout.out('enriched')}/batch_id=0")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    pipeline.run_stage(spark, layout, "sessions", None)
    assert stages.read_output(spark, layout, "sessions").count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
