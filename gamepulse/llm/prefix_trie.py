"""The prefix trie of conversations: what they share from their first turn on.

A prefix is known by two 64-bit hashes, combined from those of its turns and their places.  Conversations of
the same turns collapse into one weighted sequence, so only one copy of each goes on.  Sequences that go
on in none of the others are the leaves.  Each prefix of a sequence then adds its weight to a node, and
running word counts give what a whole subtree shares without visiting it: a node's subtree is the rest of
the sequences through it, and each node in it belongs to the smallest conversation that has it.

A long conversation is cut into chunks of turns whose totals are carried on, so it is never one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import stage

CHUNK_TURNS = 1024
BLOCK_IDS = 8192
WORD = r"[^\x20\x09-\x0D]+"
PREFIX = ["one", "two"]


class PrefixTrie(NamedTuple):
    """``nodes`` has a row for each different prefix, ``members`` one for each conversation with the ``node`` it ends at."""

    nodes: DataFrame
    members: DataFrame


def _running(turns: DataFrame, totals: dict[str, tuple]) -> DataFrame:
    """Adds running totals over each conversation's turns, this one included.

    ``totals`` gives for each new column an aggregate that can also merge its own results, what it reads, and how two results combine.
    """
    chunk = Window.partitionBy("conv", "chunk").orderBy(F.asc_nulls_first("turn"), "first", "second")
    within = turns.select("*", *[agg(column).over(chunk.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
                                 for name, (agg, column, _) in totals.items()])
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (turns.groupBy("conv", "chunk").agg(*[agg(column).alias(name) for name, (agg, column, _) in totals.items()])
               .select("conv", "chunk", *[agg(name).over(earlier).alias(f"{name}_before") for name, (agg, _, _) in totals.items()])
               .where(F.col(f"{next(iter(totals))}_before").isNotNull()))  # most conversations have one chunk
    joined = within.join(carried, ["conv", "chunk"], "left")
    both = {name: F.when(F.col(f"{name}_before").isNull(), F.col(name)).otherwise(combine(F.col(name), F.col(f"{name}_before")))
            for name, (_, _, combine) in totals.items()}
    return joined.withColumns(both).drop(*[f"{name}_before" for name in totals])


def _prefixes(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """For each turn its place from 1, the prefix that it ends, the one before, its words and those of the prefix."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    hashed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("first"), F.xxhash64(F.lit(2), text, role).alias("second"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    # written once, as the running totals read it twice
    hashed = stage(hashed.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62)))), "conversation-turns")
    placed = _running(hashed, {"depth": (F.sum, F.lit(1), lambda a, b: a + b)})
    placed = placed.withColumns({"own_one": F.xxhash64("depth", "first", "second"), "own_two": F.xxhash64("second", "first", "depth")})
    xor = lambda a, b: a.bitwiseXOR(b)
    run = _running(placed, {"one": (F.bit_xor, F.col("own_one"), xor), "two": (F.bit_xor, F.col("own_two"), xor),
                            "words_so_far": (F.sum, F.col("words"), lambda a, b: a + b)})
    return run.select("conv", "depth", *PREFIX, F.col("one").bitwiseXOR(F.col("own_one")).alias("parent_one"),
                      F.col("two").bitwiseXOR(F.col("own_two")).alias("parent_two"), "words", "words_so_far")


def _root(*columns: Column) -> list[Column]:
    """The empty prefix, in the columns of _prefixes after ``conv``."""
    return [F.lit(0).cast("long").alias(c) for c in ("depth", *PREFIX, "parent_one", "parent_two", "words", "words_so_far")]


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> PrefixTrie:
    """The trie of all conversations in ``turns``, and of those in ``conversations`` that have no turn.

    Turns count as equal when role and text are, a null one being empty.  They are ordered by
    ``turn_col``, nulls first; turns of equal number keep some order that depends on nothing but them.
    Rows without an id are left out, repeated rows are repeated turns, and without conversations there are no nodes.

    ``nodes`` has for each prefix ``node`` (its key), ``depth`` (turns), ``conv_id`` (smallest conversation
    that starts with it), ``parent_conv_id``, ``n_convs`` (such conversations), ``n_children``, ``n_leaves`` (nodes
    without children in its subtree) and ``saved_words``: the words that need not be read again in its subtree
    when the turns of each node are read once instead of once per conversation.
    """
    prefixes = stage(_prefixes(turns, id_col, turn_col, role_col, text_col), "conversation-prefixes")
    ids = prefixes.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv")))
    roots = ids.distinct().select("conv", *_root())
    last = F.max(F.struct("depth", *PREFIX, "words_so_far")).alias("last")
    ends = stage(prefixes.unionByName(roots).groupBy("conv").agg(last).select("conv", "last.*"), "conversation-ends")

    # equal conversations become one sequence; a leaf is one that no other continues
    sequences = ends.groupBy(*PREFIX, "depth").agg(F.count(F.lit(1)).alias("weight"), F.min("conv").alias("conv"),
                                                   F.any_value("words_so_far").alias("all_words"))
    continued = prefixes.select(F.col("parent_one").alias("one"), F.col("parent_two").alias("two")).distinct()
    leaves = sequences.join(continued, PREFIX, "left_anti").select("conv", F.lit(1).cast("long").alias("leaf"))
    weighted = stage(sequences.select("conv", "weight", "all_words").join(leaves, "conv", "left").fillna(0, "leaf"), "conversation-sequences")
    steps = prefixes.unionByName(weighted.select("conv", *_root())).join(weighted, "conv")

    before = F.col("words_so_far") - F.col("words")
    nodes = stage(steps.groupBy(*PREFIX).agg(
        F.any_value("depth").alias("depth"), F.any_value("parent_one").alias("parent_one"), F.any_value("parent_two").alias("parent_two"),
        F.any_value(before).alias("before"), F.min("conv").alias("conv"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("all_words") - before)).alias("read")), "conversation-nodes")
    # a sequence owns the nodes from some depth on: those that no smaller conversation has
    owned = nodes.groupBy("conv").agg(F.min("before").alias("owned_from"))
    once = (steps.join(owned, "conv").groupBy(*PREFIX)
            .agg(F.sum(F.col("all_words") - F.greatest(before, F.col("owned_from"))).alias("once")))
    children = (nodes.where("depth > 0").groupBy(F.col("parent_one").alias("one"), F.col("parent_two").alias("two"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    summed = nodes.join(once, PREFIX, "left").join(children, PREFIX, "left").select(
        F.concat_ws(":", *PREFIX).alias("node"), "depth", F.col("conv").alias("conv_id"), "parent_one", "parent_two", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (F.col("read") - F.coalesce("once", F.lit(0))).alias("saved_words"))
    # the first turns all have the root as parent, whose smallest conversation is the smallest of all
    smallest = ends.agg(F.min("conv")).first()[0]
    first = summed.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest).cast("long")))
    parents = nodes.join(children, PREFIX, "left_semi").select(F.col("one").alias("parent_one"), F.col("two").alias("parent_two"),
                                                               F.col("conv").alias("parent_conv_id"))
    later = summed.where("depth > 1").join(parents, ["parent_one", "parent_two"])
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    return PrefixTrie(first.select(*columns).unionByName(later.select(*columns)),
                      ends.select(F.col("conv").alias("conv_id"), F.concat_ws(":", *PREFIX).alias("node")))


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each ``node``: their ids in ascending order, joined by commas.

    Ids are first joined in blocks, whose texts then pass through the hash one by one; no list is held whole.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for frame in frames:
            done = []
            for owner, ids in zip(frame.node, frame.ids):
                if owner == node:
                    running.update(b",")
                else:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = owner, hashlib.sha256()
                running.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = members.groupBy("node", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(ids.alias("ids"))
    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInPandas(digest, "node string, ends_sha256 string"))
