"""Iterative graph jobs: PageRank and transitive closure.

Each round is a join and an aggregation; the plan is cut every few rounds by
writing the round's result to the shared checkpoint folder and reading it
back, so plans stay small and a lost executor only repeats the current
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.session import scratch_path


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it
    back: the returned DataFrame has no lineage behind it."""
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def pagerank(spark: SparkSession, edges: DataFrame, iterations: int = 10, src: str = "src", dst: str = "dst",
             damping: float = 0.85, keep_all_nodes: bool = False, checkpoint_every: int = 3) -> DataFrame:
    """``(node, rank)`` after ``iterations`` rounds.

    Distinct edges; every source starts at 1.0; each round a node's rank is
    ``(1 - d) + d * sum(rank / outdegree)`` over its in-edges. As in the
    classic formulation, a node that receives nothing leaves the rank table
    and stops sending, and dangling mass is lost. With ``keep_all_nodes``
    such nodes stay at ``1 - d``.
    """
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = materialize(spark, links.join(out_degree, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("_deg")).alias("_w")), "pagerank_links")
    ranks = weighted.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    nodes = None
    if keep_all_nodes:
        nodes = weighted.select(F.col("src").alias("node")).unionByName(weighted.select(F.col("dst").alias("node"))).distinct()
    for i in range(1, iterations + 1):
        contribs = weighted.join(ranks.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("_w")).alias("_c"))
        ranks = contribs.groupBy("node").agg((F.lit(1 - damping) + F.lit(damping) * F.sum("_c")).alias("rank"))
        if nodes is not None:
            ranks = nodes.join(ranks, "node", "left").select(
                "node", F.coalesce("rank", F.lit(1 - damping)).alias("rank"))
        if checkpoint_every and i % checkpoint_every == 0 and i < iterations:
            ranks = materialize(spark, ranks, "pagerank_ranks")
    return ranks


def transitive_closure(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, depth)`` for every pair joined by a path of length >= 1,
    with the length of the shortest path.

    Semi-naive rounds: only the pairs found in the last round are extended
    by one edge, and pairs already known are removed with an anti join, so
    every round's work is proportional to the new pairs. Stops when a round
    finds nothing.
    """
    e = materialize(spark, edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                    .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct(), "closure_edges")
    run = scratch_path(spark, "closure")
    paths = [f"{run}/depth=1"]
    e.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).alias("depth")).write.parquet(paths[0])
    frontier = spark.read.parquet(paths[0])
    depth = 1
    while True:
        depth += 1
        known = spark.read.parquet(*paths)
        step = (frontier.select("src", F.col("dst").alias("a")).join(e, "a")
                .select("src", F.col("b").alias("dst")).distinct())
        new = step.join(known.select("src", "dst"), ["src", "dst"], "left_anti").withColumn("depth", F.lit(depth))
        path = f"{run}/depth={depth}"
        new.write.parquet(path)
        frontier = spark.read.parquet(path)
        if frontier.isEmpty():
            break
        paths.append(path)
    return spark.read.parquet(*paths).select("src", "dst", F.col("depth").cast("int"))
