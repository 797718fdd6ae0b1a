"""Helpers for tests: run reference SQL in DuckDB over the raw tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("presence_log", "achievement_log", "friend_pages")


def duckdb_rows(base: str, sql: str, tables=RAW_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalized(rows, cols):
    return sorted(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows)


def assert_same(spark_df, base: str, sql: str, name: str = ""):
    cols = spark_df.columns
    got_rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(base, sql)
    assert dcols == cols, f"{name}: columns {dcols} != {cols}"
    want = normalized([dict(zip(dcols, r)) for r in drows], cols)
    got = normalized(got_rows, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws)[:5]
        missing = sorted(ws - gs)[:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
