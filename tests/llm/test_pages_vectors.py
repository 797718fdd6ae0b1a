"""Web archives by round trip, embedding links against brute force."""

import hashlib

import numpy as np

from gamepulse.llm.embedding_links import link_vectors
from gamepulse.llm.warc import read_records, write_archives


def test_archives_give_back_every_page(spark, tmp_path):
    long, date = "<p>made up é</p>" * 200, "2025-01-01T00:00:00Z"
    rows = [(1, "http://a.example/1", long), (5, "http://a.example/5", long), (3, None, long), (4, "x\r\ny: z", "short"),
            (2, "http://a.example/2", "short"), (6, "", None), (7, "u", ""), (8, "u", "a\r\n\r\nb" * 400)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string")
    folder = f"file://{tmp_path}/warc"
    index = write_archives(pages.repartition(2), folder, date)
    got = {r.id: r for r in read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        r, stored = got[page_id], page_id not in (1, 3)
        data = (html or "").encode()
        assert (r.record_type, r.refers_to) == (("response", None) if stored else ("revisit", 5))
        assert r.payload == ((html or "") if stored else None)
        assert (r.payload_digest, r.payload_bytes) == (hashlib.sha1(data).hexdigest(), len(data))
    assert got[4].url == "x y: z"
    some = read_records(index.where("id in (8, 2)"), folder).collect()
    assert {r.id for r in some} == {2, 8}


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/warc"
    assert read_records(write_archives(pages, folder, "2025-01-01T00:00:00Z"), folder).count() == 0


def made_up_vectors():
    rng = np.random.default_rng(4)
    rows = [(int(i), int(i % 3), v) for i, v in enumerate(rng.normal(size=(500, 16)))]
    center = rng.normal(size=16)
    rows += [(1000 + i, 1, center + rng.normal(size=16) * 0.06) for i in range(300)]
    rows += [(2000 + i, 2, center) for i in range(40)] + [(3000, 2, center * 1e-200), (3001, 2, center * 1e200)]
    rows = [(i, label, [float(x) for x in v]) for i, label, v in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0] * 3, [1.0] * 16]
    return rows + [(4000 + i, 0, v) for i, v in enumerate(odd)] + [(5000, None, [1.0] * 16)]


def test_links_are_nearly_those_of_brute_force(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: r for r in link_vectors(vectors).collect()}
    want = {}
    for label in range(3):
        own = [(i, np.array(v) / np.abs(v).max()) for i, k, v in rows
               if k == label and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
        unit = np.array([v / np.linalg.norm(v) for _, v in own])
        counts = (unit @ unit.T >= 0.93).sum(axis=1) - 1
        want |= {i: int(n) for (i, _), n in zip(own, counts)}
    assert len(got) == len(rows)
    assert all(r.n_links <= want.get(i, 0) for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(want.values())
    assert all(got[i].component_id == 2000 for i in (2000, 2039, 3000, 3001))
    assert got[4000].kept and got[4000].component_id == 4000
    assert sum(got[1000 + i].component_id == 1000 for i in range(300)) >= 297


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
