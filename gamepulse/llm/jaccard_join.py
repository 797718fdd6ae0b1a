"""Joins texts whose sets of word shingles are alike, through token-group matrices.

Sketches first partition the texts into families: texts that may be alike, joined by a leader for
each pair of sketch values.  The members of a family are then compared exactly.  They are dealt to blocks of
bounded size, and a block is cut into small groups of similar texts.  A group stores the union of its
shingles; a text can only be alike one of its members if it overlaps that union enough, so only the
groups that qualify are opened.  Blocks of a large family share a few of its members, which ties
alike texts of all blocks together; whatever is still apart afterwards is dealt to blocks too, and
each of these is compared with each block of the family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.bitmap_filter import near_ids
from gamepulse.llm.buffers import mix
from gamepulse.llm.shingles import shingle_sets
from gamepulse.operators.graph import connected_components
from gamepulse.session import stage

BANDS = 24
BAND_GROUPS = 3
BLOCK_TEXTS = 128
BLOCK_BYTES = 1 << 20
SEARCHED_BLOCKS = 8
SHARED_TEXTS = 8
GROUP_TEXTS = 8


def _sketches(docs: DataFrame) -> DataFrame:
    """For each id the size and a fingerprint of its shingle set, its bytes and BANDS sketch values.

    Each value combines the smallest hashes of two permutations, so it is equal for two texts with
    the square of their similarity as probability: all differ once in 4 * 10^8 pairs at 0.75.
    """
    odd = np.random.default_rng(5).integers(0, 2**63, 2 * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, bounds in shingle_sets(batch.column(1)):
                n, sizes = len(bounds) - 1, np.diff(bounds)
                full = np.flatnonzero(sizes)
                bands, prints = np.zeros((n, BANDS), np.uint64), np.zeros(n, np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    prints[full] = np.add.reduceat(mix(found * odd[0] + odd[1]), starts)
                    for k in range(BANDS):
                        low, high = (np.minimum.reduceat((found ^ (found >> np.uint64(31))) * odd[2 * k + j], starts)
                                     for j in (0, 1))
                        bands[full, k] = mix(low * np.uint64(3) + high + np.uint64(k))
                rows = batch.slice(at, n)
                at += n
                yield pa.record_batch(
                    [rows.column(0), pa.array(sizes.astype(np.int64)), pa.array(prints.view(np.int64)),
                     pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())), rows.column(2)],
                    names=["id", "n_shingles", "print", "bands", "bytes"])

    return docs.select("id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")).mapInArrow(
        sketch, "id long, n_shingles long, print long, bands array<long>, bytes int")


def _blocks(times: int = 1) -> Column:
    """How many blocks the grouped texts fill, of ``times`` the usual size."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES) / times).cast("int")


def _families(sets: DataFrame) -> DataFrame:
    """``family`` of each set (``id``, ``bands``, ``bytes``) that may be alike another, and its blocks.

    The sketch values lie in BAND_GROUPS groups, and sets with two equal values in one group are a
    family.  So any two sets with more than BAND_GROUPS equal values are, whatever else holds these values.
    """
    bands = F.col("bands")
    pairs = [F.xxhash64(bands[i], bands[j]) for i in range(BANDS) for j in range(i + BAND_GROUPS, BANDS, BAND_GROUPS)]
    values = sets.select("id", F.explode(F.array(*pairs)).alias("pair"))
    leaders = values.groupBy("pair").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    edges = values.join(leaders.drop("last"), "pair").where("id != leader").select(
        F.col("id").alias("src"), F.col("leader").alias("dst")).distinct()
    edges = stage(edges, "sketch-edges")
    nodes = edges.selectExpr("src as id").unionByName(edges.selectExpr("dst as id")).distinct()
    members = connected_components(nodes, edges).withColumnRenamed("component", "family").join(
        sets.select("id", "bytes"), "id")
    sizes = members.groupBy("family").agg(_blocks().alias("blocks"), F.count(F.lit(1)).alias("n"))
    return stage(members.join(sizes, "family"), "families")


def alike_pairs(sets: list[np.ndarray], percent: int, queries: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) that link the sets as all pairs with enough similarity would.

    Sets that are already linked through others are not compared.  With ``queries``, that many first
    sets are compared with the others only.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
    root, pairs = np.arange(len(sets)), []
    asked = queries or len(sets)
    reach = codes[:starts[asked - 1] + sizes[asked - 1]]

    def overlap(of: np.ndarray) -> np.ndarray:
        """Shingles that each set asked for has in common with the union of the sets ``of``."""
        union = np.zeros(len(tokens), np.int64)
        for k in of:
            union[codes[starts[k]:starts[k] + sizes[k]]] = 1
        return np.add.reduceat(union[reach], starts[:asked])

    # similar texts have similar smallest hashes, so neighbours in this order make good groups
    members = queries + np.argsort([s[0] for s in sets[queries:]], kind="stable")
    for at in range(0, len(members), GROUP_TEXTS):
        group = members[at:at + GROUP_TEXTS]
        opened = 100 * overlap(group) >= percent * sizes[:asked]
        for j in group:
            apart = np.flatnonzero(opened & (root[:asked] != root[j]))
            if len(apart):
                both = overlap([j])[apart]
                for i in apart[100 * both >= percent * (sizes[apart] + sizes[j] - both)]:
                    if root[i] != root[j]:
                        pairs.append((i, j))
                        root[root == root[i]] = root[j]
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links inside each (family, block) of ``rows``: ``id``, ``text`` and whether it is a ``query``."""
    def link(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, queries = None, [], [], 0

        def close() -> pa.RecordBatch:
            own = np.array(ids)
            if len(sets) > queries and len(sets) > 1:
                i, j = alike_pairs(sets, percent, queries)
            else:
                i = j = np.zeros(0, np.int64)
            return pa.record_batch([pa.array(own[i], pa.int64()), pa.array(own[j], pa.int64())], names=["src", "dst"])

        for batch in blocks:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(4))))
            at = 0
            for found, bounds in shingle_sets(batch.column(4)):
                for k in range(len(bounds) - 1):
                    family, block, member, id_ = keys[at]
                    at += 1
                    if (family, block) != key:
                        if ids:
                            yield close()
                        key, ids, sets, queries = (family, block), [], [], 0
                    ids.append(id_)
                    sets.append(found[bounds[k]:bounds[k + 1]].copy())
                    queries += not member
        if ids:
            yield close()

    rows = rows.select("family", "block", (~F.col("query")).alias("member"), "id", "text")
    return (rows.repartition("family", "block").sortWithinPartitions("family", "block", "member", "id")
            .mapInArrow(link, "src long, dst long"))


def join_similar(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each id ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two texts link when their sets of five-word shingles have at least ``percent`` of their union in
    common.  A null or empty text has no shingles and links with nothing.  Ids are whole numbers; rows
    without one are left out, and of rows that share an id the longest text counts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = stage(_sketches(docs), "sketches")
    one = sketches.groupBy("id").agg(F.max_by(F.struct("n_shingles", "print", "bands", "bytes"), F.struct("bytes", "print")).alias("s"))
    one = one.select("id", "s.*")
    # equal sets are compared as one
    sets = stage(one.where("n_shingles > 0").groupBy("n_shingles", "print").agg(
        F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"), F.min_by("bytes", "id").alias("bytes")), "sets")
    copies = one.where("n_shingles > 0").join(sets.select("n_shingles", "print", F.col("id").alias("first")),
                                              ["n_shingles", "print"]).selectExpr("id as src", "first as dst").where("src != dst")

    members = _families(sets)
    texts = stage(near_ids(docs, members, "id").join(members.drop("bytes"), "id"), "family-texts")
    every, own = F.sequence(F.lit(0), F.col("blocks") - 1), F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    shared = F.pmod(F.xxhash64(F.lit("shared"), "id"), F.col("n")) < SHARED_TEXTS
    dealt = texts.withColumns({"block": F.explode(F.when(shared, every).otherwise(own)), "query": F.lit(False)})
    links = stage(_links(dealt, percent), "links")

    large = members.where("blocks > 1").select("id", "family", "bytes")
    if not large.isEmpty():
        parts = large.join(connected_components(large, links.join(large.select(F.col("id").alias("src")), "src")), "id")
        main = (parts.groupBy("family", "component").count().groupBy("family")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
        apart = stage(parts.join(main, "family").where("component != main").select("id", "family", "bytes"), "apart")
        # each block of queries meets each block of members, so no group grows with its family
        fills = (large.groupBy("family").agg(_blocks(SEARCHED_BLOCKS).alias("rows"))
                 .join(apart.groupBy("family").agg(_blocks(SEARCHED_BLOCKS).alias("cols")), "family"))
        rows, cols = F.col("rows").cast("long"), F.col("cols").cast("long")
        row, col = (F.pmod(F.xxhash64(F.lit("search"), "id"), n) for n in (rows, cols))
        searched = texts.join(fills, "family")
        queries = searched.join(apart.select("id"), "id").withColumns(
            {"block": F.explode(F.sequence(col, col + (rows - 1) * cols, cols)), "query": F.lit(True)})
        searched = searched.withColumns(
            {"block": F.explode(F.sequence(row * cols, row * cols + cols - 1)), "query": F.lit(False)})
        links = links.unionByName(stage(_links(queries.unionByName(searched), percent), "links"))

    edges = links.unionByName(copies)
    nodes = edges.selectExpr("src as id").unionByName(edges.selectExpr("dst as id"))
    return (one.join(connected_components(nodes, edges), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))
