"""Near-duplicate vectors found through a pivot-permutation index.

A vector is described by the order of its nearest pivots.  It is posted to the lists of the first of
them; vectors of a list that share enough pivots are candidates, and their cosine is then computed
in double precision.  Long lists are cut into blocks that are compared two by two, so no task holds
a whole list.  Only counts and links to one root leave a block, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.graph import connected_components
from gamepulse.session import stage

PIVOTS_MOST = 4096
PIVOTS_APART = 0.7
DESCRIBED = 8
POSTED = 5
SHARED = 2
BLOCK = 128


def _usable(vector) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit rows, cut or filled with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :min(len(v), width)] = v[:width]
    # scaled first, as squares of very large or small components leave the range of a double
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.finfo(float).tiny)


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches through ``linked`` (square, symmetric)."""
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(new, low):
            return low
        low = new


def _spread(unit: np.ndarray) -> np.ndarray:
    """Leaves out pivots near another, whose order would differ even between vectors that are alike."""
    chosen: list[int] = []
    for i, vector in enumerate(unit):
        if not chosen or (unit[chosen] @ vector).max() < PIVOTS_APART:
            chosen.append(i)
    return unit[chosen]


def _posted(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Posts each vector to the lists of its ``POSTED`` nearest pivots, with all that describe it."""
    def describe(frames):
        for frame in frames:
            for at in range(0, len(frame), 1024):
                part = frame.iloc[at:at + 1024]
                near = np.argsort(-(_matrix(part.vector, pivots.shape[1]) @ pivots.T), axis=1, kind="stable")
                yield part.assign(pivots=[row.tolist() for row in near[:, :DESCRIBED]])

    fields = "label string, vector array<double>, rep long, size long, pivots array<int>"
    described = classes.mapInPandas(describe, fields)
    return described.withColumn("pivot", F.explode(F.slice("pivots", 1, POSTED)))


def _in_blocks(posted: DataFrame) -> DataFrame:
    """Cuts each list into blocks and sends a vector to every pair of blocks that holds its own."""
    sizes = posted.groupBy("label", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    return (posted.join(sizes, ["label", "pivot"]).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def _compare(threshold: float):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("rep", ignore_index=True)
        unit = _matrix(frame.vector, len(frame.vector[0]))
        described = np.array(frame["pivots"].tolist())
        posted, here = described[:, :POSTED], frame["pivot"][0]
        shared = sum((described[:, k, None, None] == described[None]).any(axis=2).astype(int)
                     for k in range(described.shape[1]))
        # a pair that meets in several lists counts in that of the smallest pivot to which both are posted
        first = np.full(shared.shape, np.iinfo(np.int64).max)
        for k in range(posted.shape[1]):
            both = (posted[:, k, None, None] == posted[None]).any(axis=2)
            first = np.where(both, np.minimum(first, posted[:, k, None]), first)
        linked = (first == here) & (shared >= min(SHARED, described.shape[1]))
        if frame.low[0] != frame.high[0]:
            linked &= frame.block.to_numpy()[:, None] != frame.block.to_numpy()
        np.fill_diagonal(linked, False)
        rows, columns = np.nonzero(linked)
        close = np.einsum("ij,ij->i", unit[rows], unit[columns]) >= threshold
        linked[rows[~close], columns[~close]] = False
        ids = frame.rep.to_numpy(np.int64)
        out = pd.DataFrame({"rep": ids, "links": linked @ frame["size"].to_numpy(np.int64), "root": _roots(linked, ids)})
        return out[out.links > 0]

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``threshold``.

    Returns for each id ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (whether it is that one).  Ids are whole
    numbers; rows without one are left out, and rows that share an id are one vector that has the
    links of all.  Vectors without a label or a direction, or of different lengths, link with nothing.

    The pivots are a sample of 2 * sqrt(vectors) vectors, at most ``PIVOTS_MOST``, without those near
    another.  Each vector is indexed.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
    usable = rows.where(F.col("label").isNotNull() & _usable(F.col("vector"))).distinct()
    # equal vectors are compared as one; the number of components keeps other lengths apart
    usable = usable.withColumn("label", F.concat_ws(":", F.size("vector"), "label"))
    classes = stage(usable.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("size")),
                    "vectors")
    n = classes.count()
    chosen = classes.orderBy(F.xxhash64("rep"), "label").select("vector").limit(
        min(PIVOTS_MOST, math.ceil(2 * math.sqrt(n)))).toPandas().vector
    ids = rows.select("id").distinct()
    if not n:
        return ids.selectExpr(f"id as `{id_col}`", "0L as n_links", "id as component_id", "true as kept")
    pivots = _spread(_matrix(chosen, max(map(len, chosen))))

    found = stage(_in_blocks(_posted(classes, pivots)).groupBy("label", "pivot", "low", "high")
                  .applyInPandas(_compare(threshold), "rep long, links long, root long"), "vector-links")
    members = usable.join(classes, ["label", "vector"]).select("id", "rep", "size")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    counted = (members.join(links, "rep", "left").groupBy("id")
               .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    edges = found.selectExpr("rep as src", "root as dst").unionByName(members.selectExpr("id as src", "rep as dst"))
    edges = edges.where("src != dst").distinct()
    components = connected_components(edges.selectExpr("src as id").unionByName(edges.selectExpr("dst as id")), edges)
    component = F.coalesce("component", "id")
    return (ids.join(counted, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
