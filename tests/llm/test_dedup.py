"""Exact copies, similar texts and repeated passages against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from gamepulse.llm import jaccard_join
from gamepulse.llm import exact_dedup
from gamepulse.llm.exact_dedup import drop_copies, mark_copies
from gamepulse.llm.jaccard_join import BANDS, _families, join_similar
from gamepulse.llm.suffix_dedup import SuffixLevels, drop_repeats

WORDS = [f"w{i}" for i in range(4000)]


def made_up_texts(seed=1):
    """Invented texts: copies, near copies, shared passages, repeated lines and odd rows."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, base, line = text(60), text(120).split(), text(22) + "\n"
    rows = [text(rng.randint(1, 150)) for _ in range(40)] + [base and " ".join(base)] * 5
    for _ in range(60):
        words = base.copy()
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append(" ".join(words))
    rows += [f"{text(20)} {passage} {text(30)}" for _ in range(20)] + [line * 9, "é" * 300, "ab" * 400, "x" * 250]
    rows += [None, "", "  \n", "One two", "one  TWO", "a b c d e", "A B C D E", "a b c d e f"]
    rng.shuffle(rows)
    return dict(enumerate(rows))


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns whose names the operators use themselves
    rows = [(i, t, "k", 1.5, i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double, id long").repartition(3)


def test_copies_are_those_of_brute_force(docs, texts, monkeypatch):
    prints = {i: hashlib.sha256(re.sub(r"[ \t-\r]+", " ", t or "").encode()).hexdigest() for i, t in texts.items()}
    groups = defaultdict(list)
    for i, p in prints.items():
        groups[p].append(i)
    # also with a filter too small for the rows, and with texts that are not frequent
    for most, frequent in ((1 << 29, 1000), (100, 20), (1 << 15, 1)):
        monkeypatch.setattr(exact_dedup, "FREQUENT", frequent)
        found = mark_copies(docs, max_filter_bits=most).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == {
            (i, min(groups[p]), len(groups[p]), i == min(groups[p]), p) for i, p in prints.items()}
        assert len(found) == len(texts)


def test_one_row_of_each_text_stays_with_its_columns(spark, docs, texts):
    kept = drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    marked = {r.doc_id for r in mark_copies(docs).where("kept").collect()}
    rows = kept.collect()
    assert {r.doc_id for r in rows} == marked and len(rows) == len(marked)
    assert all(r.text == texts[r.doc_id] and r.kept == "k" for r in rows)


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_are_those_of_brute_force(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_large_families_are_searched_in_blocks(docs, texts, monkeypatch):
    whole = {r.doc_id: r.component_id for r in join_similar(docs).collect()}
    monkeypatch.setattr("gamepulse.llm.jaccard_join.BLOCK_TEXTS", 10)
    assert {r.doc_id: r.component_id for r in join_similar(docs).collect()} == whole


def test_no_group_of_texts_grows_with_its_family(spark, monkeypatch):
    # made-up pages of one template, too different to link, and two that do
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    template = text(60)
    pages = [f"{template} {text(25)}" for _ in range(400)]
    pages.append(pages[7] + " more")
    groups, links = [], jaccard_join._links

    def watched(rows, percent):
        groups.append(max(r["count"] for r in rows.groupBy("family", "block").count().collect()))
        return links(rows, percent)

    monkeypatch.setattr(jaccard_join, "_links", watched)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    found = join_similar(spark.createDataFrame(enumerate(pages), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(400)} | {400: 7}
    assert len(groups) == 2 and max(groups) < 150


def test_texts_are_a_family_though_others_lead_all_their_common_values(spark):
    # made-up sketches: 100 and 101 have four values in common, and each is also held by a text with a smaller id
    fresh = iter(range(1000, 10**6))
    common = {0: 1, 7: 2, 11: 3, 20: 4}
    sketch = lambda held: [held.get(k) or next(fresh) for k in range(BANDS)]
    rows = [(i, sketch({k: v}), 10) for i, (k, v) in enumerate(common.items())]
    rows += [(100, sketch(common), 10), (101, sketch(common), 10)]
    found = {r.id: r.family for r in _families(spark.createDataFrame(rows, "id long, bands array<long>, bytes int")).collect()}
    assert found == {100: 100, 101: 100}


def test_repeated_passages_are_those_of_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = (bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone),
                   len(re.findall(b"\1+", bytes(gone))))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeats(docs).collect()}
    assert got == want


def test_long_texts_are_cut_into_parts(spark, monkeypatch):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(700))
    text = "".join(rng.choice("abcdefgh ") for _ in range(9000))
    rows = [(1, text[:4000] + passage + text[4000:]), (2, passage + text[:50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr("gamepulse.llm.suffix_dedup.SLICE_BYTES", 1000)
    got = {r.doc_id: r.n_removed for r in drop_repeats(docs).collect()}
    assert got == {1: 0, 2: 700}


def test_levels_grow_geometrically():
    import numpy as np
    levels, seen = SuffixLevels(), set()
    rng = np.random.default_rng(1)
    for _ in range(64):
        batch = rng.integers(0, 3000, 50).astype(np.uint64)
        got = levels.add(batch)
        for value, earlier in zip(batch.tolist(), got):
            assert (value in seen) == earlier
            seen.add(value)
    sizes = [len(x) for x in levels.levels]
    assert sum(sizes) == len(seen) and sizes == sorted(sizes, reverse=True) and len(sizes) < 8


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(none).count() == drop_copies(none).count() == 0
    assert join_similar(none).count() == drop_repeats(none).count() == 0
