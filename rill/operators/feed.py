"""Follower feed over ``posts(author, ts, content)`` and follow edges.

Feeds are computed by joins rather than kept as per-user inboxes: the
newest ``n`` posts are picked per author first (a bounded group limit), and
only those are joined to the follow edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators.relational import latest_per_key
from rill.operators.ranking import top_n_per_group


def follow_state(requests: DataFrame, follower: str = "follower_id", followee: str = "followee_id",
                 action: str = "action", ts: str = "event_ms", tiebreak: str = "event_id") -> DataFrame:
    """Current edges after replaying follow/unfollow requests: per pair the
    request with the greatest (ts, tiebreak) wins; ``follow`` means an edge.
    Returns ``(follower_id, followee_id, since_ms)``."""
    last = latest_per_key(requests.select(follower, followee, action, ts, tiebreak), [follower, followee],
                          [ts, tiebreak])
    return last.where(F.col(action) == "follow").select(
        F.col(follower).alias("follower_id"), F.col(followee).alias("followee_id"), F.col(ts).alias("since_ms"))


def follow(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Add edges; repeated edges are kept once (the earliest ``since_ms``)."""
    return (edges.unionByName(new_edges.select(*edges.columns))
            .groupBy("follower_id", "followee_id").agg(F.min("since_ms").alias("since_ms")))


def unfollow(edges: DataFrame, removed: DataFrame) -> DataFrame:
    """Remove edges."""
    return edges.join(removed.select("follower_id", "followee_id"), ["follower_id", "followee_id"], "left_anti")


def relations(edges: DataFrame) -> DataFrame:
    """Per user: ascending ids followed and ascending follower ids."""
    from rill.operators.aggregates import cogroup

    return cogroup({
        "following": (edges, "follower_id", F.col("followee_id")),
        "followers": (edges, "followee_id", F.col("follower_id")),
    }, key_col="user_id")


def newest_posts(posts: DataFrame, n: int, author: str = "author_id", ts: str = "posted_ms",
                 key: str = "post_key") -> DataFrame:
    """The ``n`` newest posts of every author (ties by greater key)."""
    return top_n_per_group(posts, [author], [F.col(ts).desc(), F.col(key).desc()], n, "_r").drop("_r")


def home_feed(edges: DataFrame, posts: DataFrame, per_author: int = 2) -> DataFrame:
    """Each follower's feed: the newest ``per_author`` posts of every author
    they follow, numbered newest first. Authors match by exact id."""
    kept = newest_posts(posts, per_author)
    joined = edges.select("follower_id", F.col("followee_id").alias("author_id")).join(kept, "author_id")
    return top_n_per_group(joined, ["follower_id"], [F.col("posted_ms").desc(), F.col("post_key").desc()],
                           2 ** 31 - 1, "position")


def publish(inbox: DataFrame, edges: DataFrame, new_posts: DataFrame, per_author: int = 2) -> DataFrame:
    """Fan new posts out to the inboxes of the author's current followers,
    keeping the newest ``per_author`` entries per (follower, author).
    ``inbox`` has ``(follower_id, author_id, posted_ms, post_key)``."""
    fanned = (edges.select("follower_id", F.col("followee_id").alias("author_id"))
              .join(new_posts.select("author_id", "posted_ms", "post_key"), "author_id")
              .select(*inbox.columns))
    merged = inbox.unionByName(fanned).distinct()
    return top_n_per_group(merged, ["follower_id", "author_id"], [F.col("posted_ms").desc(), F.col("post_key").desc()],
                           per_author, "_r").drop("_r")


def update_inbox(inbox: DataFrame, requests: DataFrame, posts: DataFrame, since_ms: int, per_author: int = 2) -> DataFrame:
    """The inbox after the follow requests and posts from ``since_ms`` on.

    ``requests`` and ``posts`` hold everything up to now, ``inbox`` the state before
    ``since_ms``. Entries of pairs with a new request are dropped; if the pair still
    stands, the author's newest posts are filled in again. All other followers
    receive the new posts. Both tables are read whole, but only changed entries are joined anew.
    """
    pair = ["follower_id", "author_id"]
    touched = requests.where(F.col("event_ms") >= since_ms).select("follower_id", F.col("followee_id").alias("author_id")).distinct()
    edges = follow_state(requests)
    current = edges.select("follower_id", F.col("followee_id").alias("author_id"))
    entries = posts.select("author_id", "posted_ms", "post_key")
    backfill = current.join(touched, pair, "left_semi").join(newest_posts(entries, per_author), "author_id")
    kept = inbox.join(touched, pair, "left_anti").unionByName(backfill.select(*inbox.columns))
    return publish(kept, edges, newest_posts(entries.where(F.col("posted_ms") >= since_ms), per_author), per_author)
