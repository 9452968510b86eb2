"""Histories, inboxes, transitions and reports, with small inputs made up for the tests."""

import datetime as dt
import math

import pytest

from rill.operators import cells, clickstream, ml
from rill.plans import  feed, reports
from rill.plans import ml as ml_jobs
from rill.plans.streams import department_reports
from tests.conftest import data_root
from tests.oracle import duck


def test_versions_kept_by_family(spark):
    rows = [("t", "r", family, "q", ts, str(ts)) for family in ("info", "stats", None) for ts in (1, 2, 3)]
    table = spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, ts long, value string")
    kept = cells.newest_by_family(table, {"info": 2}, default=1).select("family", "version", "ts").collect()
    assert set(map(tuple, kept)) == {("info", 1, 3), ("info", 2, 2), ("stats", 1, 3), (None, 1, 3)}


def test_inbox_is_the_same_in_any_number_of_batches(spark, tmp_dir):
    requests = [(1, 7, 1001, "follow", 10), (2, 8, 1001, "follow", 15), (3, 7, 1001, "unfollow", 50),
                (4, 7, 1001, "follow", 70), (5, 8, 1001, "stop", 90), (6, 9, 9, "follow", 95), (7, 9, 9, "follow", 96)]
    posts = [(f"{a}_{ms}", a, ms) for a, ms in [(1001, 5), (1001, 20), (1001, 60), (1001, 80), (9, 1), (4, 30)]]
    spark.createDataFrame(requests, "event_id long, follower_id long, followee_id long, action string, event_ms long").write.parquet(
        f"{tmp_dir}/follow_events.parquet")
    spark.createDataFrame(posts, "post_key string, author_id long, posted_ms long").write.parquet(f"{tmp_dir}/posts.parquet")
    expected = {(7, 1001, "1001_80", 80), (7, 1001, "1001_60", 60), (9, 9, "9_1", 1)}
    for batches in (1, 2, 5):
        assert set(map(tuple, feed.feed_publish_inbox(spark, tmp_dir, batches).collect())) == expected


def test_stored_inbox_goes_on_with_new_changes(spark, tmp_dir):
    def arrive(requests, posts):
        spark.createDataFrame(requests, "event_id long, follower_id long, followee_id long, action string, event_ms long").write.mode("append").parquet(
            f"{tmp_dir}/follow_events.parquet")
        spark.createDataFrame([(f"{a}_{ms}", a, ms) for a, ms in posts], "post_key string, author_id long, posted_ms long").write.mode("append").parquet(
            f"{tmp_dir}/posts.parquet")
        return {tuple(r)[:3] for r in feed.feed_publish_inbox(spark, tmp_dir, 2, f"{tmp_dir}/inbox").collect()}

    first = {(7, 1, "1_5"), (8, 1, "1_5")}
    assert arrive([(1, 7, 1, "follow", 10), (2, 8, 1, "follow", 12)], [(1, 5)]) == first
    assert arrive([], []) == first
    assert arrive([(3, 8, 1, "unfollow", 30)], [(1, 40)]) == {(7, 1, "1_5"), (7, 1, "1_40")}


def test_moves_between_pages(spark):
    start = dt.datetime(2026, 3, 1, 1, 50)
    seen = [(0, "a"), (20, "b"), (50, "b"), (81, "c")]  # the second view lies in the next bucket, the last in a new session
    views = spark.createDataFrame([(1, i, start + dt.timedelta(minutes=m), url) for i, (m, url) in enumerate(seen)],
                                  "user_id long, view_id long, view_ts timestamp, url string")
    moves = [tuple(r)[1:] for r in clickstream.page_transitions(views).collect()]
    assert sorted(moves, key=str) == sorted(
        [(None, "a"), ("a", "b"), ("b", "b"), ("b", None), (None, "c"), ("c", None)], key=str)
    assert clickstream.page_transitions(views.limit(0)).isEmpty()


def test_factor_errors_follow_from_the_factors(spark, small_root):
    pairs = ml_jobs.rated_pairs(spark, small_root)
    found = ml_jobs.ml_factor_rmse(spark, small_root).collect()
    factors = {(r["side"], r["id"]): r["factors"] for r in found}
    squares, ratings = {}, []
    for user, item, rating in pairs.collect():
        error = rating - sum(a * b for a, b in zip(factors["user", user], factors["item", item]))
        ratings.append(rating)
        for key in (("user", user), ("item", item)):
            squares.setdefault(key, []).append(error**2)
    assert len(found) == len(squares)
    for r in found:
        own = squares[r["side"], r["id"]]
        assert r["pairs"] == len(own) and r["rmse"] == pytest.approx(math.sqrt(sum(own) / len(own)), abs=1e-6)
    mean = sum(ratings) / len(ratings)
    plain = math.sqrt(sum((x - mean) ** 2 for x in ratings) / len(ratings))
    assert math.sqrt(sum(r["pairs"] * r["rmse"] ** 2 for r in found if r["side"] == "user") / len(ratings)) <= 0.8 * plain


def test_profile_counts_every_column(spark, small_root):
    con = duck(small_root)
    found = reports.catalog_profile(spark, small_root).collect()
    assert {r["table_name"] for r in found} == set(reports.RAW_TABLES)
    for name, column, _, *counts in found:
        assert tuple(counts) == con.execute(f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM {name}').fetchone()


def test_department_report_of_each_batch(spark, tmp_dir):
    lines = [(1, "1,Ann,F, 20,CS"), (1, "1,Ann,F,22,CS"), (1, "2,Bo,M,n/a,cs"), (1, "x,Bo,M,30,CS"), (1, "3,Cy,M,30"), (2, "1,Ann,F,,CS")]
    for batch in (1, 2):
        spark.createDataFrame([x for x in lines if x[0] == batch], "batch_no int, line string").coalesce(1).write.mode("append").parquet(tmp_dir + "/in")
    arriving = spark.readStream.schema("batch_no int, line string").option("maxFilesPerTrigger", 1).parquet(tmp_dir + "/in")
    found = set(map(tuple, department_reports(arriving).collect()))
    assert found == {(1, "CS", 2, 1, 21.0), (1, "cs", 1, 1, None), (2, "CS", 1, 1, None)}
