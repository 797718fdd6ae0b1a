"""Tables updated in place: one row per key, and no change applied twice or half."""

from pathlib import Path

from gamepulse.streaming.tables import KeyedTable


def rows(table, spark):
    return sorted(map(tuple, table.read(spark).collect()))


def test_updates_touch_only_their_keys_and_buckets(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", "key string, n long", ["key"], buckets=8)
    assert rows(table, spark) == [] and not table.has(spark, 0)
    table.upsert(spark.createDataFrame([(f"k{i}", i) for i in range(50)], "key string, n long"), 0)
    before = {p: p.stat().st_mtime_ns for p in Path(table.path).rglob("*.parquet")}
    table.upsert(spark.createDataFrame([("k3", 300), ("new", 1)], "key string, n long"), 1)
    assert rows(table, spark) == sorted([(f"k{i}", 300 if i == 3 else i) for i in range(50)] + [("new", 1)])
    after = {p for p in Path(table.path).rglob("*.parquet")}
    assert len(after & set(before)) >= 6  # at most two of eight buckets were rewritten
    table.upsert(spark.createDataFrame([], "key string, n long"), 2)
    assert len(rows(table, spark)) == 51


def test_a_repeated_micro_batch_changes_nothing(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", "key string, n long", ["key"], buckets=4)
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "key string, n long"), 0)
    # a sum that was computed from the table as it is after the first attempt
    table.upsert(table.read(spark).selectExpr("key", "n + 1 as n"), 0)
    assert rows(table, spark) == [("a", 1), ("b", 1)]
    table.upsert(table.read(spark).selectExpr("key", "n + 1 as n"), 1)
    assert rows(table, spark) == [("a", 2), ("b", 2)]


def test_stopped_while_buckets_are_replaced(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", "key string, n long", ["key"], buckets=2)
    table.upsert(spark.createDataFrame([(f"k{i}", 0) for i in range(20)], "key string, n long"), 0)
    table.upsert(spark.createDataFrame([("k1", 5)], "key string, n long"), 1)
    # as if the run had ended after taking the old bucket away and before the new one was in place
    gone = next(p for p in Path(table.path).glob("bucket=*") if any("k1" == r.key for r in spark.read.parquet(str(p)).collect()))
    gone.rename(tmp_path / "gone")
    table.upsert(spark.createDataFrame([("k1", 6)], "key string, n long"), 1)
    assert rows(table, spark) == sorted((f"k{i}", 5 if i == 1 else 0) for i in range(20))


def test_rows_of_one_value_lie_together(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", "key string, title string", ["key", "title"], ["key"], buckets=16)
    table.upsert(spark.createDataFrame([(k, t) for k in "abcdef" for t in "xyz"], "key string, title string"), 0)
    found = table.matching(spark.createDataFrame([("b",), ("b",), ("q",)], "key string"))
    assert sorted(map(tuple, found.collect())) == [("b", t) for t in "xyz"]
