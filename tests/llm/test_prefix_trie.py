"""The prefix trie against a plain version, on small conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

from gamepulse.llm import prefix_trie
from gamepulse.llm.prefix_trie import build_trie, member_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Every node as (smallest member, depth, parent's, members, children, leaves, saved words, ends)."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, m in members.items():
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].split()) if p else 0
            leaves[p[:d]] += not children[p]
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             tuple(sorted(c for c in m if len(conversations[c]) == len(p)))) for p, m in members.items()}


def found_trie(trie):
    ends = defaultdict(list)
    for r in trie.members.collect():
        ends[r.node].append(r.conv_id)
    return {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words, tuple(sorted(ends[r.node])))
            for r in trie.nodes.collect()}


def test_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_TURNS", 3)  # so that short conversations also have several chunks
    pick = random.Random(2)
    chats = {c: tuple((pick.choice(["user", "assistant"]), pick.choice(["", "yes", "oh no", "a b c"])) for _ in range(pick.randint(0, 9)))
             for c in range(150)}
    chats |= {c: chats[c % 7] for c in range(200, 260)}  # copies
    chats[-5] = tuple([("user", "again and again")] * 40)
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    trie = build_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert found_trie(trie) == plain_trie(chats)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "hello"), (1, 0, "user", None), (2, None, "", "hello"), (2, 5, "user", ""), (2, 5, "user", ""), (None, 0, "user", "x")]
    assert found_trie(build_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(
        {1: (("", "hello"), ("user", "")), 2: (("", "hello"), ("user", ""), ("user", ""))})


def test_no_conversations(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert not trie.nodes.count() and not trie.members.count()


def test_member_digests(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", 4)
    lists = {"a": [-9, -1, 3, 4, 20, 100], "b": [7], "c": list(range(50))}
    rows = spark.createDataFrame([(i, n) for n, ids in lists.items() for i in reversed(ids)], "conv_id long, node string")
    assert {r.node: r.ends_sha256 for r in member_digests(rows).collect()} == {
        n: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for n, ids in lists.items()}
