import pytest

from rill.plans import feed, graph, ratings
from tests.conftest import data_root
from tests.oracle import compare, duck

CASES = [
    (feed.feed_follow_state, feed.FEED_FOLLOW_STATE_SQL),
    (feed.feed_relations, feed.FEED_RELATIONS_SQL),
    (feed.feed_home, feed.FEED_HOME_SQL),
    (feed.feed_author_posts, feed.FEED_AUTHOR_POSTS_SQL),
    (graph.graph_pagerank, graph.GRAPH_PAGERANK_SQL),
    (graph.graph_transitive_closure, graph.GRAPH_TRANSITIVE_CLOSURE_SQL),
    (ratings.item_rating_stats, ratings.ITEM_RATING_STATS_SQL),
    (ratings.user_top_items, ratings.USER_TOP_ITEMS_SQL),
    (ratings.item_daily_max_sum, ratings.ITEM_DAILY_MAX_SUM_SQL),
    (ratings.user_activity_cogroup, ratings.USER_ACTIVITY_COGROUP_SQL),
    (ratings.posting_raters, ratings.POSTING_RATERS_SQL),
    (ratings.points_feature_sums, ratings.POINTS_FEATURE_SUMS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert compare(job(spark, root), duck(root), sql) is None


def test_ratings_sample_is_seeded_and_exact(spark, root):
    a = ratings.ratings_sample(spark, root, 50, 7).collect()
    b = ratings.ratings_sample(spark, root, 50, 7).collect()
    c = ratings.ratings_sample(spark, root, 50, 8).collect()
    assert len(a) == 50 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
