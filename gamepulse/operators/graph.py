"""Iterative graph algorithms on edge DataFrames: connected components and PageRank.

Both run as a loop of DataFrame joins and aggregates; each round's result is
checkpointed to the shared checkpoint folder so the lineage stays short and a
lost executor only recomputes one round.  Only a convergence number per round
comes back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, cutting its lineage.

    Persisting first lets the checkpoint write reuse the computed partitions
    instead of running the plan a second time; once written, the result reads
    from the checkpoint files and the cached copy is released.
    """
    cached = df.persist()
    written = cached.checkpoint()
    cached.unpersist()
    return written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Each node u links every larger neighbour to the smallest of u and its neighbours."""
    both = _both_ways(edges)
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")).coalesce(tasks)
    return both.where("dst > src").join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Each node u links itself and its neighbours, all smaller, to the smallest of them."""
    m = edges.groupBy("src").agg(F.min("dst").alias("m")).coalesce(tasks)
    linked = edges.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).coalesce(tasks)
    own = m.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where("src != dst").distinct().coalesce(tasks)


def _fingerprint(edges: DataFrame):
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("src", "dst")).alias("h")).first()
    return row["n"], row["h"]


EDGES_PER_TASK = 500_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component (``component``).

    Alternates large-star and small-star rounds (Kiveris et al., 2014), which
    converge in O(log^2 n) rounds, until a pair of rounds leaves the edge set
    unchanged.  ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst``.
    Small edge sets use few tasks, whatever the session's number of partitions.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    downward = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = materialize(downward.where("src != dst").distinct())
    before = _fingerprint(current)
    while before[0]:
        tasks = before[0] // EDGES_PER_TASK + 1
        current = materialize(_small_star(_large_star(current.coalesce(tasks), tasks), tasks))
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    # every node but the smallest of a component now has one edge, to that one
    return (nodes.select("id").distinct().join(current.select(F.col("src").alias("id"), F.col("dst").alias("m")), "id", "left")
            .select("id", F.coalesce("m", "id").alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 2000,
             steps_per_round: int = 10) -> DataFrame:
    """Weighted PageRank with teleport and dangling mass spread evenly; ranks sum to 1.

    ``edges`` has ``src``, ``dst`` and ``weight``; nodes are all endpoints.  The
    teleport (1 - damping of every node's mass) and the whole mass of dangling
    nodes flow into one virtual node, which hands it out evenly in the next step.
    Every step is then one join and one aggregate with no global sum, and the
    stationary mass of the real nodes, divided by its total, is the PageRank
    vector.  Steps are chained ``steps_per_round`` at a time between checkpoints;
    iteration stops when a round changes the normalised ranks by less than ``tol`` (L1), and
    fails if none of ``max_iter`` steps gets there.  Without edges there are no ranks.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w")).transform(materialize)
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    ids = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct()
    nodes = (ids.join(out.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), on="id", how="left")
             .select("id", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling"))).transform(materialize)
    n = nodes.count()
    if not n:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    hub = F.struct(F.lit(True).alias("t"), F.lit("").alias("id"))

    def real(c):
        return F.struct(F.lit(False).alias("t"), F.col(c).alias("id"))

    follow = e.join(out, on="src").select(real("src").alias("src"), real("dst").alias("dst"),
                                          (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
    to_hub = nodes.select(real("id").alias("src"), hub.alias("dst"),
                          F.when(F.col("dangling"), F.lit(1.0)).otherwise(F.lit(1.0 - damping)).alias("p"))
    from_hub = nodes.select(hub.alias("src"), real("id").alias("dst"), F.lit(1.0 / n).alias("p"))
    trans = follow.unionByName(to_hub).unionByName(from_hub).transform(materialize)

    mass = (nodes.select(real("id").alias("node"), F.lit(1.0 / (n + 1)).alias("m"))
            .unionByName(spark.range(1).select(hub.alias("node"), F.lit(1.0 / (n + 1)).alias("m"))))

    def normalised(m: DataFrame) -> DataFrame:
        real_mass = m.where(~F.col("node.t"))
        total = real_mass.agg(F.sum("m")).scalar()
        return real_mass.select(F.col("node.id").alias("id"), (F.col("m") / total).alias("rank"))

    previous = normalised(mass).transform(materialize)
    rounds = 0
    for _ in range(max(1, max_iter // steps_per_round)):
        for _ in range(steps_per_round):
            mass = (mass.join(trans, mass["node"] == trans["src"])
                    .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("m") * F.col("p")).alias("m")))
        mass = mass.transform(materialize)
        current = normalised(mass).transform(materialize)
        delta = (current.join(previous.select("id", F.col("rank").alias("old")), on="id")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        previous = current
        rounds += 1
        if delta < tol:
            return previous
    raise RuntimeError(f"PageRank still changes by {delta} after {rounds * steps_per_round} steps")
