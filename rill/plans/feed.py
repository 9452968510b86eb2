"""Follower-feed jobs over ``follow_events`` and ``posts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import feed
from rill.operators.ranking import with_global_position
from rill.session import scratch_path
from rill.sources.catalog import newest_version
from rill.sources.delivery import FolderStore, deliver_once
from rill.sources.files import publish_bucketed
from rill.tables import read_table


def current_edges(spark: SparkSession, root: str) -> DataFrame:
    return feed.follow_state(read_table(spark, root, "follow_events"))


def feed_follow_state(spark: SparkSession, root: str) -> DataFrame:
    """Current follow edges after replaying every request."""
    return current_edges(spark, root)


EDGES_CTE = """
WITH last AS (
  SELECT follower_id, followee_id, action, event_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY follower_id, followee_id ORDER BY event_ms DESC, event_id DESC) AS rn
    FROM follow_events) WHERE rn = 1
), edges AS (
  SELECT follower_id, followee_id, event_ms AS since_ms FROM last WHERE action = 'follow'
)
"""

FEED_FOLLOW_STATE_SQL = EDGES_CTE + "SELECT * FROM edges"


def feed_relations(spark: SparkSession, root: str) -> DataFrame:
    """Per user, who they follow and who follows them."""
    return feed.relations(current_edges(spark, root))


FEED_RELATIONS_SQL = EDGES_CTE + """
, users AS (SELECT follower_id AS user_id FROM edges UNION SELECT followee_id FROM edges)
SELECT u.user_id,
       coalesce((SELECT list(followee_id ORDER BY followee_id) FROM edges e WHERE e.follower_id = u.user_id), []) AS following,
       coalesce((SELECT list(follower_id ORDER BY follower_id) FROM edges e WHERE e.followee_id = u.user_id), []) AS followers
FROM users u
"""


def feed_home(spark: SparkSession, root: str, per_author: int = 2) -> DataFrame:
    """Every user's home feed: the newest posts of each followed author."""
    posts = read_table(spark, root, "posts")
    home = feed.home_feed(current_edges(spark, root), posts, per_author)
    return home.select("follower_id", F.col("position").cast("int"), "author_id", "post_key", "posted_ms", "content")


FEED_HOME_SQL = EDGES_CTE + """
, kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY posted_ms DESC, post_key DESC) AS r
                 FROM posts) WHERE r <= 2
)
SELECT e.follower_id,
       (row_number() OVER (PARTITION BY e.follower_id ORDER BY k.posted_ms DESC, k.post_key DESC))::INT AS position,
       k.author_id, k.post_key, k.posted_ms, k.content
FROM edges e JOIN kept k ON k.author_id = e.followee_id
"""


def feed_author_posts(spark: SparkSession, root: str, author_id: int = 1001) -> DataFrame:
    """All posts of one author, numbered newest first."""
    posts = read_table(spark, root, "posts").where(F.col("author_id") == author_id)
    ranked = with_global_position(spark, posts.select("post_key", "posted_ms", "content"),
                                  [F.col("posted_ms").desc(), F.col("post_key").desc()])
    return ranked.select(F.col("position").cast("int"), "post_key", "posted_ms", "content")


FEED_AUTHOR_POSTS_SQL = """
SELECT (row_number() OVER (ORDER BY posted_ms DESC, post_key DESC))::INT AS position, post_key, posted_ms, content
FROM posts WHERE author_id = 1001
"""


INBOX = "follower_id long, author_id long, post_key string, posted_ms long"


def feed_publish_inbox(spark: SparkSession, root: str, batches: int = 2, table_path: str | None = None) -> DataFrame:
    """Keep a stored inbox, the newest two posts per follower and author, up to
    date while users post, follow and unfollow.

    The changes are applied in ``batches`` spans of equal time. Each writes a new
    version of the table, named for the time before which all changes are in it, so
    readers always find a whole inbox. Another run goes on from that time.
    """
    table_path = table_path or scratch_path(spark, "inbox")
    posts = read_table(spark, root, "posts").select("author_id", "post_key", "posted_ms")
    requests = read_table(spark, root, "follow_events")
    times = posts.select(F.col("posted_ms").alias("ms")).union(requests.select("event_ms"))
    first, last = times.agg(F.min("ms"), F.max("ms")).first()
    inbox, applied = newest_version(spark, table_path, INBOX)
    if last is None or last < applied:
        return inbox
    first = max(first, applied)
    cuts = sorted({first + (last + 1 - first) * i // batches for i in range(batches + 1)})
    for start, end in zip(cuts, cuts[1:]):
        feed.update_inbox(inbox, requests.where(F.col("event_ms") < end), posts.where(F.col("posted_ms") < end),
                          start).write.parquet(f"{table_path}/version={end}")
        inbox = spark.read.schema(INBOX).parquet(f"{table_path}/version={end}")
    return inbox


FEED_PUBLISH_INBOX_SQL = EDGES_CTE + """
, kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY posted_ms DESC, post_key DESC) AS r
                 FROM posts) WHERE r <= 2
)
SELECT e.follower_id, k.author_id, k.post_key, k.posted_ms FROM edges e JOIN kept k ON k.author_id = e.followee_id
"""


def feed_author_audience(spark: SparkSession, root: str, table: str = "follow_edges", out_path: str | None = None) -> DataFrame:
    """Each author's posts, followers, mutual follows and followers who post themselves.

    The current edges are stored bucketed by follower, so looking up which followers
    post shuffles the posts only.
    """
    edges = current_edges(spark, root).select("follower_id", "followee_id")
    edges = publish_bucketed(edges, table, out_path or scratch_path(spark, "follow_edges"), "follower_id")
    posts = read_table(spark, root, "posts").groupBy("author_id").agg(
        F.count("*").alias("posts"), F.max("posted_ms").alias("last_posted_ms"))
    writers = posts.select(F.col("author_id").alias("follower_id"), F.lit(True).alias("writes"))
    followers = edges.join(writers, "follower_id", "left").groupBy(F.col("followee_id").alias("author_id")).agg(
        F.count("*").alias("followers"), F.count_if("writes").alias("posting_followers"))
    # Both directions of a mutual follow have the same pair; a self-follow is its own.
    pairs = edges.groupBy(F.least("follower_id", "followee_id").alias("one"), F.greatest("follower_id", "followee_id").alias("other")).count()
    mutual = pairs.where("count = 2 OR one = other").select(F.explode(F.array_distinct(F.array("one", "other"))).alias("author_id"))
    mutual = mutual.groupBy("author_id").agg(F.count("*").alias("mutual_followers"))
    together = posts.unionByName(followers, allowMissingColumns=True).unionByName(mutual, allowMissingColumns=True)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    return together.groupBy("author_id").agg(total("posts"), F.max("last_posted_ms").alias("last_posted_ms"),
                                             *map(total, ("followers", "mutual_followers", "posting_followers")))


FEED_AUTHOR_AUDIENCE_SQL = EDGES_CTE + """
, p AS (SELECT author_id, count(*) AS posts, max(posted_ms) AS last_posted_ms FROM posts GROUP BY ALL),
f AS (
  SELECT e.followee_id AS author_id, count(*) AS followers,
         count(*) FILTER (EXISTS (SELECT 1 FROM edges b WHERE b.follower_id = e.followee_id AND b.followee_id = e.follower_id)) AS mutual_followers,
         count(*) FILTER (e.follower_id IN (SELECT author_id FROM p)) AS posting_followers
  FROM edges e GROUP BY ALL)
SELECT author_id, coalesce(posts, 0) AS posts, last_posted_ms, coalesce(followers, 0) AS followers,
       coalesce(mutual_followers, 0) AS mutual_followers, coalesce(posting_followers, 0) AS posting_followers
FROM p FULL JOIN f USING (author_id)
"""


def posts_deliver_once(spark: SparkSession, root: str, store: FolderStore | None = None, parts: int = 32) -> DataFrame:
    """Deliver all posts from the workers to an outside store, each exactly once even if
    a part fails midway and is repeated, and read the store back."""
    posts = read_table(spark, root, "posts").select("post_key", "author_id", "posted_ms", "content")
    store = store or FolderStore(scratch_path(spark, "delivered_posts"))
    sent = deliver_once(posts, store, "post_key", parts)
    return spark.read.schema(posts.schema).parquet(store.path) if sent else posts.limit(0)


POSTS_DELIVER_ONCE_SQL = "SELECT post_key, author_id, posted_ms, content FROM posts"
