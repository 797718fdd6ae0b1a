"""Toxicity by held-out accuracy, personal data against the plain patterns."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from gamepulse.llm import personal_data
from gamepulse.llm.personal_data import KINDS, SpanModel, find_personal_data, fit_spans, redact, span_list
from gamepulse.llm.toxicity import THRESHOLD, fit_toxicity, learn_lexicon

# The rules as plain patterns, without what makes them fast.
PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        x = int(c) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def plain_spans(text):
    out = []
    for k, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (k == 0 or k == 1 and all(int(x) <= 255 for x in m[0].split("."))
                    or k == 2 and 12 <= len(digits) <= 19 and luhn(digits) or k == 3 and 9 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(out))


def test_strict_spans_are_those_of_the_plain_patterns(spark):
    rng = random.Random(6)  # invented strings of the signs that matter
    texts = ["".join(rng.choice("ab1290..@@+-_ ()é𝒳%") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a.b@c.de_f@g.hi", "4111 1111 1111 1111 x", "+1 (212) 555-0100", "1.2.3.4.5.6.7.8", "000255.1.1.1", ""]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    found = find_personal_data(docs, SpanModel("", {})).select("doc_id", span_list(F.col("spans")).alias("s"))
    assert {r.doc_id: r.s for r in found.collect()} == {i: plain_spans(t) for i, t in enumerate(texts)} | {len(texts): ""}


@pytest.fixture(scope="module")
def spans(spark):
    """A model fitted to invented contact data."""
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [f"text {rng.choice(['ann', 'bob'])}{digits(2)}@mail.example.com and +1 ({digits(3)}) 555-{digits(4)} or "
            f"order {digits(9)} of 2024-{digits(2)}-{digits(2)}" for _ in range(900)]
    return fit_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))


def test_trees_add_disguised_spans_and_leave_plain_text(spark, spans):
    rows = [(1, "write to ann17 (at) mail (dot) example (dot) com", "kept"), (2, "order 123456789 of 2024-10-11", "kept"),
            (3, None, None), (4, "a@b.cc, +1 (212) 555-0100!", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = redact(docs, spans)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: "write to [email]", 2: rows[1][1], 3: None, 4: "[email], [phone]!"}


def test_no_examples_add_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fit_spans(none).thresholds == {} and find_personal_data(none, fit_spans(none)).count() == 0
    assert len(personal_data.KINDS) == 4


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)  # invented insults stand for real ones
    words, bad = [f"plain{chr(97 + i % 26)}{i}" for i in range(500)], ["grobnik", "Zlomper", "wrathel"]
    rows = []
    for i in range(1600):
        text, toxic = [rng.choice(words) for _ in range(40)], int(i % 5 == 0)
        for _ in range(3 * toxic):
            text[rng.randrange(40)] = "you " + rng.choice(bad) + rng.choice(["", "s", "en"])
        rows.append((i, " ".join(text), toxic, 0.5))
    rows += [(2000, None, None, 0.5), (2001, "", 7, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = fit_toxicity(docs, docs.where("doc_id % 4 != 2"))
    scored = model.score(docs)
    assert sorted(scored.columns) == sorted(docs.columns)
    held = [r for r in scored.collect() if r.doc_id % 4 == 2 and r.toxic is not None]
    right = sum((r.score >= THRESHOLD) == (r.toxic == 1) for r in held)
    assert right >= 0.97 * len(held)
    assert all(0 <= r.score < THRESHOLD for r in scored.where("doc_id >= 2000").collect())


def test_lexicon_learns_from_texts_with_one_header_and_from_short_ones(spark):
    # made-up comments: "zorgle" and "blimfark" stand for toxic words
    header = " ".join(f"header{i}" for i in range(60))
    rows = [(f"{header} note{i} {'zorgle' if i % 2 else 'fine'}", i % 2) for i in range(60)]
    rows += [(f"blimfark n{i}", 1) for i in range(20)] + [("copied rarity", 1)] * 30
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"zorgle", "blimfark"} <= lexicon.keys() and "rarity" not in lexicon


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in fit_toxicity(docs, labels).score(docs).collect()] == [0.0]


def test_disguised_contact_data_is_found_and_numbers_are_left(spark, spans):
    rng = random.Random(9)  # invented contact data in forms that the patterns miss, and invented order lines
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    hidden = [rng.choice([f"text ann{digits(2)} (at) mail (dot) example (dot) com", f"text and 001 ({digits(3)}) 555-{digits(4)} or"])
              for _ in range(200)]
    plain = [f"order {digits(9)} of 2024-{digits(2)}-{digits(2)}" for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(hidden + plain)), "doc_id long, text string")
    found = {r.doc_id for r in find_personal_data(docs, spans).where(F.size("spans") > F.size("strict_spans")).collect()}
    assert len(found & set(range(200))) >= 190  # recall
    assert len(found - set(range(200))) <= 4  # precision


def test_long_texts_with_many_spans(spark, spans):
    # an invented server log of 1 MB
    text = "".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256} GET /é\n" for i in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    found = find_personal_data(docs, spans).select(F.size("strict_spans").alias("n"), F.col("strict_spans")[59_999].alias("last")).first()
    assert found.n == 60_000 and text[found.last.start:found.last.end] == "10.0.234.95"
    assert redact(docs, spans).first().text == "[ip] GET /é\n" * 60_000
    assert time.monotonic() - started < 60
