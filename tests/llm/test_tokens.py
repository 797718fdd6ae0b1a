"""Token ids, packing and edited counts against the tokenizers library and exact round trips."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gamepulse.llm.chunk_bpe import decode_documents, encode_documents
from gamepulse.llm.edit_counts import SEGMENTS, CountTree, count_trees, edit_trees, recount_edited
from gamepulse.llm.packing import pack_documents, plan_sequences
from gamepulse.llm.tokenizer import load_bpe, vocabulary_path

PARTS = ["plain words ", "It's ", "tab\t", "  two", "\n\n", "é ü 漢字 ", "x1y2 ", "?!... ", "<|endoftext|>", " <|endoftext|> ", "I'LL "]


@pytest.fixture(scope="module")
def texts():
    """Invented texts with special strings, odd spacing and shared passages."""
    rng = random.Random(5)
    shared = "".join(rng.choice(PARTS[:8]) for _ in range(900))
    rows = ["".join(rng.choice(PARTS) for _ in range(n)) for n in (0, 1, 3, 50, 700, 2500)]
    rows += [shared + rows[3], rows[4] + shared, None, "a" * 9000, " " * 5000 + "b", "a b " * 3000, "漢字" * 4000]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)


def test_ids_are_those_of_the_tokenizers_library(docs, texts, ids):
    encoded = encode_documents(docs, vocabulary_path())
    assert {r.doc_id: r.ids for r in encoded.collect()} == ids
    assert {r.doc_id: r.text for r in decode_documents(encoded, vocabulary_path()).collect()} == {
        i: t or "" for i, t in texts.items()}


def test_very_long_white_space():
    bpe, text = load_bpe(vocabulary_path()), "a" + " " * 1_000_000 + "b"
    assert bpe.decode(bpe.encode(text)) == text


@pytest.mark.parametrize("capacity", [64, 1024])
def test_packed_pieces_rebuild_every_text(docs, ids, capacity):
    rows = pack_documents(docs, vocabulary_path(), capacity).collect()
    ends, pieces = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        whole = np.array([*ids[r.doc_id], 2], "<u4")
        assert zlib.crc32(whole[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == capacity or r.piece == 0
        pieces[r.doc_id] += r.length
    assert max(ends.values()) <= capacity
    assert pieces == {i: len(x) + 1 for i, x in ids.items()}


def test_plan_places_every_piece_and_wastes_little():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 1025, 3000), np.full(500, 300), np.arange(1, 1025), np.array([1024])):
        counts, placed = Counter(lengths.tolist()), Counter()
        plan = plan_sequences(counts, 1024)
        for pattern in plan:
            assert sum(pattern.lengths) <= 1024
            for x in pattern.lengths:
                placed[x] += pattern.count
        assert placed == counts
    assert plan_sequences({512: 2, 700: 1, 324: 1, 500: 1, 300: 1, 224: 1}, 1024)[0].count == 1
    assert sum(p.count for p in plan_sequences({700: 1, 324: 1, 500: 1, 300: 1, 224: 1}, 1024)) == 2
    assert plan_sequences({}, 1024) == []


def some_edits(rng, text):
    """Made-up edits of a text, and the text after them."""
    edits, new, at = [], "", 0
    for _ in range(rng.randint(0, 4)):
        start = rng.randint(at, len(text))
        end = rng.randint(start, min(len(text), start + rng.choice([0, 40, 900])))
        edits.append((start, end, "".join(rng.choice(PARTS) for _ in range(rng.choice([0, 1, 200])))))
        new, at = new + text[at:start] + edits[-1][2], end
    return edits, new + text[at:]


def test_counts_after_rounds_of_edits_equal_a_full_encoding():
    rng, bpe = random.Random(8), load_bpe(vocabulary_path())
    for _ in range(100):
        text = "".join(rng.choice([*PARTS, "漢字。漢字，x", "か！'s"]) for _ in range(rng.choice([0, 4, 300])))
        tree = CountTree.of(text, bpe)
        for _ in range(4):
            edits, text = some_edits(rng, text)
            tree.edit(edits)
            assert "".join(tree.segments) == text
            assert tree.sums[1] == sum(tree.counts) == len(bpe.encode(text))


def test_kept_trees_take_further_rounds(spark):
    rng, bpe = random.Random(3), load_bpe(vocabulary_path())
    texts = {1: "some plain words " * 2000, 2: None, 3: "", 4: "漢字仮名。交文，" * 3000}
    trees = count_trees(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary_path())
    for _ in range(2):
        edits = {}
        for i, text in texts.items():
            edits[i], texts[i] = some_edits(rng, text or "")
        changes = spark.createDataFrame(list(edits.items()), "doc_id long, edits array<struct<start:int,end:int,text:string>>")
        rows = edit_trees(trees.join(changes, "doc_id"), vocabulary_path()).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: len(bpe.encode(t)) for i, t in texts.items()}
        trees = spark.createDataFrame([(r.doc_id, r.segments) for r in rows], f"doc_id long, segments {SEGMENTS.simpleString()}")
    one = spark.createDataFrame([(4, [(9000, 9002, "新")])], "doc_id long, edits array<struct<start:int,end:int,text:string>>")
    again = edit_trees(trees.join(one, "doc_id"), vocabulary_path()).first()
    assert 0 < again.n_chars_encoded_again < 2000 < again.n_chars


def test_edits_encode_little_again(spark):
    rows = [(1, "some plain words " * 2000, [(5000, 5004, "new")]), (2, None, None), (3, "a b", [(9, 12, " c"), None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = {r.doc_id: r for r in recount_edited(docs, vocabulary_path()).collect()}
    assert 0 < got[1].n_chars_encoded_again < 2000 < got[1].n_chars
    assert (got[2].n_tokens, got[2].n_tokens_edited, got[3].n_tokens, got[3].n_tokens_edited) == (0, 0, 2, 3)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(none, vocabulary_path()).count() == pack_documents(none, vocabulary_path()).count() == 0
