"""Iterative graph algorithms on edge DataFrames.

Each round is an ordinary join and aggregate over the edge list.  Rounds are
cut off from their lineage with a checkpoint (``quarry.session.materialize``, the session's
shared checkpoint folder), so a lost executor recomputes one round, not the
whole history, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.skew import join_grouped
from quarry.session import materialize, shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (join_grouped(sym, low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = join_grouped(edges, low, "a")
    moved = joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    kept = joined.select(F.col("a"), F.col("m").alias("b"))
    return moved.unionByName(kept).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True when every edge points at a node with no edge of its own.

    Large-star and small-star keep connectivity and always point an edge at
    the smaller node, so at that point each star is one whole component and
    its centre is the component's smallest node.
    """
    return edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty()


def connected_components(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node of an undirected graph given as
    (a, b) pairs, component being the smallest node id of the component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    converge in a logarithmic number of rounds and never gather a component
    into one task.
    """
    shared_dir(pairs.sparkSession)
    edges = materialize(pairs.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    for _ in range(max_rounds):
        if _is_forest_of_stars(edges):
            break
        edges = materialize(_small_star(_large_star(edges)))
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    # At the fixed point every edge points from a node to its component's root.
    roots = edges.select(F.col("b").alias("node")).distinct().join(
        edges.select(F.col("a").alias("node")), "node", "left_anti")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def core_numbers(pairs: DataFrame, block: int = 3, max_blocks: int = 10_000) -> DataFrame:
    """(node, neighbours, core) for every node of an undirected graph given as (a, b) pairs.

    A node's core number is the largest k for which it lies in a group whose
    members all have k neighbours inside the group.  Every node starts with its
    number of neighbours and repeatedly takes the largest k that k of its
    neighbours reach; once nothing changes, these are the core numbers (Lu et
    al., 2016).  A node's neighbours are counted by value before they meet, so
    a node with very many sends a few rows.
    """
    shared_dir(pairs.sparkSession)
    once = pairs.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(once.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                                      F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("l")).select("l.*"))
    degrees = links.groupBy("node").agg(F.count("*").alias("neighbours"))
    cores = materialize(degrees.withColumn("core", F.col("neighbours")))
    down = Window.partitionBy("node").orderBy(F.desc("reach"))

    def step(cores: DataFrame) -> DataFrame:
        reach = links.join(cores.select(F.col("node").alias("other"), F.col("core").alias("reach")), "other").groupBy("node", "reach").agg(F.count("*").alias("n"))
        best = reach.withColumn("so_many", F.sum("n").over(down)).groupBy("node").agg(F.max(F.least("so_many", "reach")).alias("core"))
        return cores.select("node", "neighbours").join(best, "node")

    total = cores.agg(F.sum("core")).first()[0]
    for _ in range(max_blocks):
        for _ in range(block):
            cores = step(cores)
        cores = materialize(cores)
        # Core numbers only ever fall, so an equal sum means that none changed.
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if total == before:
            return cores
    raise RuntimeError(f"core numbers did not settle within {max_blocks * block} steps")


def pagerank(weights: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             block: int = 10, max_blocks: int = 100) -> DataFrame:
    """(node, rank) solving the weighted PageRank equations.

    ``weights`` holds (src, dst, w); rank mass of nodes that send nothing is
    spread evenly over all nodes.  With uniform teleport that solution is
    proportional to the solution y of ``y = 1 + d * P^T y`` over the sending
    nodes alone, so each step is one join and one aggregate with no global
    scalar, and the ranks are y divided by its sum.  Steps run in blocks of
    ``block`` inside one plan; each block is checkpointed and iteration stops
    once the block's relative L1 change is below ``tol``.
    """
    spark = weights.sparkSession
    shared_dir(spark)
    nodes = materialize(weights.select(F.col("src").alias("node"))
                        .unionByName(weights.select(F.col("dst").alias("node"))).distinct())
    out_w = weights.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = materialize(weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))

    def step(y: DataFrame) -> DataFrame:
        contrib = (norm.join(y.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("y") * F.col("p")).alias("c")))
        return nodes.join(contrib, "node", "left").select(
            "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("y"))

    y = materialize(nodes.select("node", F.lit(1.0).alias("y")))
    for _ in range(max_blocks):
        prev = y
        nxt = prev
        for _ in range(block):
            nxt = step(nxt)
        y = materialize(nxt)
        change = (y.join(prev.withColumnRenamed("y", "old"), "node")
                  .agg(F.sum(F.abs(F.col("y") - F.col("old"))) / F.sum("y")).first()[0])
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_blocks * block} steps")
    total = y.agg(F.sum("y")).scalar()
    return y.select("node", (F.col("y") / total).alias("rank"))
