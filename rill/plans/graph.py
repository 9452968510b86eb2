"""Graph jobs: PageRank over the follow graph and the referral closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import graph
from rill.plans.feed import EDGES_CTE, current_edges
from rill.tables import read_table


def graph_pagerank(spark: SparkSession, root: str, iterations: int = 10) -> DataFrame:
    """PageRank of users over the current follow edges (follower to followee)."""
    ranks = graph.pagerank(spark, current_edges(spark, root), iterations, "follower_id", "followee_id")
    return ranks.select(F.col("node").alias("user_id"), "rank")


def _pagerank_sql(iterations: int = 10) -> str:
    parts = [EDGES_CTE, """
, links AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM edges),
deg AS (SELECT src, count(*) AS n FROM links GROUP BY src),
r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM links)"""]
    for i in range(1, iterations + 1):
        parts.append(f"""
, r{i} AS (
  SELECT l.dst AS node, 0.15 + 0.85 * sum(r.rank / d.n) AS rank
  FROM links l JOIN deg d ON l.src = d.src JOIN r{i - 1} r ON r.node = l.src GROUP BY l.dst)""")
    parts.append(f"\nSELECT node AS user_id, rank FROM r{iterations}\n")
    return "".join(parts)


GRAPH_PAGERANK_SQL = _pagerank_sql(10)


def graph_transitive_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every (ancestor, descendant) pair on a referral path, with the
    shortest path length."""
    members = read_table(spark, root, "members").where(F.col("referred_by").isNotNull())
    closure = graph.transitive_closure(spark, members, "referred_by", "user_id")
    return closure.select(F.col("src").alias("ancestor"), F.col("dst").alias("descendant"), "depth")


GRAPH_TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT referred_by AS a, user_id AS b FROM members WHERE referred_by IS NOT NULL),
tc(ancestor, descendant, depth) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT tc.ancestor, e.b, tc.depth + 1 FROM tc JOIN e ON e.a = tc.descendant
)
SELECT ancestor, descendant, min(depth)::INT AS depth FROM tc GROUP BY ancestor, descendant
"""
