"""Rating, training-point and activity jobs: per-item statistics, per-user
top items, two-level aggregates, cogroups, set membership, vector sums and
seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators.aggregates import cogroup, membership, two_level, vector_sums
from rill.operators.ranking import top_n_lists
from rill.operators.relational import latest_per_key
from rill.operators.sampling import sample_exact
from rill.plans.feed import EDGES_CTE, current_edges
from rill.tables import read_table

FEATURE_DIMS = 10


def item_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per item: rows, mean non-null rating and distinct raters. The
    distinct count runs as (item, user) de-duplication then a count, both
    partial aggregates, so the hot item is spread over all tasks."""
    r = read_table(spark, root, "ratings")
    return r.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
                                    F.countDistinct("user_id").alias("raters"))


ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*)::BIGINT AS ratings, avg(rating)::DOUBLE AS mean_rating,
       count(DISTINCT user_id)::BIGINT AS raters
FROM ratings GROUP BY item_id
"""


def user_top_items(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each user's ``n`` highest-rated items (latest rating per item)."""
    r = read_table(spark, root, "ratings").where(F.col("rating").isNotNull())
    current = latest_per_key(r.select("user_id", "item_id", "rating", "rated_ts"), ["user_id", "item_id"],
                             ["rated_ts", "rating"])
    lists = top_n_lists(current, ["user_id"], [F.col("rating").desc(), F.col("item_id")], n, ["item_id", "rating"])
    return lists.select("user_id", F.col("item_id").alias("top_items"), F.col("rating").alias("top_ratings"))


USER_TOP_ITEMS_SQL = """
WITH cur AS (
  SELECT user_id, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, rating DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
), top AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS r FROM cur
)
SELECT user_id, list(item_id ORDER BY r) AS top_items, list(rating ORDER BY r) AS top_ratings
FROM top WHERE r <= 3 GROUP BY user_id
"""


def item_daily_max_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per item, the sum over UTC days of that day's highest rating."""
    r = read_table(spark, root, "ratings").where(F.col("rating").isNotNull()).withColumn("day", F.to_date("rated_ts"))
    return two_level(r, "item_id", "day", "rating", F.max, F.sum, out="max_sum", count_col="days")


ITEM_DAILY_MAX_SUM_SQL = """
SELECT item_id, count(*)::BIGINT AS days, sum(m)::DOUBLE AS max_sum FROM (
  SELECT item_id, CAST(rated_ts AS DATE) AS day, max(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
) GROUP BY item_id
"""


def user_activity_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per user, side by side: their posts, current followees and rated items."""
    posts = read_table(spark, root, "posts")
    ratings = read_table(spark, root, "ratings")
    return cogroup({
        "posts": (posts, "author_id", F.col("post_key")),
        "followees": (current_edges(spark, root), "follower_id", F.col("followee_id")),
        "items": (ratings.select("user_id", "item_id").distinct(), "user_id", F.col("item_id")),
    }, key_col="user_id")


USER_ACTIVITY_COGROUP_SQL = EDGES_CTE + """
, p AS (SELECT author_id AS user_id, list(post_key ORDER BY post_key) AS posts FROM posts GROUP BY 1),
f AS (SELECT follower_id AS user_id, list(followee_id ORDER BY followee_id) AS followees FROM edges GROUP BY 1),
i AS (SELECT user_id, list(DISTINCT item_id ORDER BY item_id) AS items FROM ratings GROUP BY 1),
u AS (SELECT user_id FROM p UNION SELECT user_id FROM f UNION SELECT user_id FROM i)
SELECT u.user_id, coalesce(p.posts, []) AS posts, coalesce(f.followees, []) AS followees, coalesce(i.items, []) AS items
FROM u LEFT JOIN p USING (user_id) LEFT JOIN f USING (user_id) LEFT JOIN i USING (user_id)
"""


def posting_raters(spark: SparkSession, root: str) -> DataFrame:
    """Every user who posted or rated, flagged by which they did."""
    return membership({
        "posted": (read_table(spark, root, "posts"), "author_id"),
        "rated": (read_table(spark, root, "ratings"), "user_id"),
    }, key_col="user_id")


POSTING_RATERS_SQL = """
WITH a AS (SELECT DISTINCT author_id AS user_id FROM posts), b AS (SELECT DISTINCT user_id FROM ratings)
SELECT coalesce(a.user_id, b.user_id) AS user_id, a.user_id IS NOT NULL AS posted, b.user_id IS NOT NULL AS rated
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
"""


def points_feature_sums(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise feature sums per label over well-formed points."""
    p = read_table(spark, root, "points").where(F.size("features") == FEATURE_DIMS)
    out = vector_sums(p, "label", "features", FEATURE_DIMS)
    return out.select("label", F.col("dim").cast("int"), F.col("total").cast("double"), "points")


POINTS_FEATURE_SUMS_SQL = """
SELECT label, (d - 1)::INT AS dim, sum(features[d])::DOUBLE AS total, count(*)::BIGINT AS points
FROM points, range(1, 11) t(d) WHERE len(features) = 10 GROUP BY label, d
"""


def ratings_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``n`` ratings rows (all rows when fewer)."""
    r = read_table(spark, root, "ratings")
    return sample_exact(r, n, seed)
