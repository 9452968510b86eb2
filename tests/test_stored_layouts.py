"""Jobs that store, replace, lay out and deliver rows, with small inputs made up for the tests."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rill.operators import clickstream, logs
from rill.operators import events as ev
from rill.plans import clicks, counters, events, feed, ml, text, topics
from rill.plans import logs as log_jobs
from rill.sources.catalog import replace_partitions
from rill.sources.delivery import FolderStore, deliver_once
from tests.oracle import compare, duck

CASES = [
    (counters.ingest_load_report, counters.INGEST_LOAD_REPORT_SQL),
    (clicks.user_active_streaks, clicks.USER_ACTIVE_STREAKS_SQL),
    (clicks.click_retention, clicks.CLICK_RETENTION_SQL),
    (feed.feed_author_audience, feed.FEED_AUTHOR_AUDIENCE_SQL),
    (feed.posts_deliver_once, feed.POSTS_DELIVER_ONCE_SQL),
    (topics.topic_gap_audit, topics.TOPIC_GAP_AUDIT_SQL),
    (text.chat_speaker_turns, text.CHAT_SPEAKER_TURNS_SQL),
    (log_jobs.log_client_peaks, log_jobs.LOG_CLIENT_PEAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert compare(job(spark, root), duck(root), sql) is None


def day(n):
    return dt.date(2026, 3, n)


@pytest.mark.parametrize("parts", [1, 7])
def test_longest_run_of_days_in_any_partitioning(spark, parts):
    days = [(1, 3), (1, 1), (1, 2), (1, 2), (1, 9), (2, 5), (3, 1), (3, 2), (3, 8), (3, 9), (4, None)]
    table = spark.createDataFrame([(u, d and day(d)) for u, d in days], "user long, day date").repartition(parts)
    found = {r["user"]: r["days"] and tuple(r["days"]) for r in table.groupBy("user").agg(clickstream.day_runs("day").alias("days")).collect()}
    assert found == {1: (4, 2, 3, day(1), day(3)), 2: (1, 1, 1, day(5), day(5)), 3: (4, 2, 2, day(1), day(2)), 4: None}


def test_counts_taken_while_writing(spark, small_root, tmp_dir):
    # Made-up bodies: two good entries, then six that break a rule each.
    bodies = ["a: 7 ;B:08", "a:b", "a:1:2", "1234567890", "a:1234567890", "", "x:\u0661"]
    spark.createDataFrame([(i, b) for i, b in enumerate(bodies + bodies[:1])], "event_id long, body string").where("event_id < 7").union(
        spark.createDataFrame([(0, bodies[0])], "event_id long, body string")).write.parquet(f"{tmp_dir}/ingest_events.parquet")
    report = counters.ingest_load_report(spark, tmp_dir, f"{tmp_dir}/out").first()
    assert tuple(report) == (7, 8, 2, 6)
    assert set(map(tuple, spark.read.parquet(f"{tmp_dir}/out").select("event_id", "name", "count").collect())) == {(0, "A", 7), (0, "B", 8)}
    # A model of the same session still reaches the workers.
    assert len(ml.ml_logistic_predict(spark, small_root).take(2)) == 2


def test_stored_edges_are_not_shuffled_again(spark, small_root):
    feed.feed_author_audience(spark, small_root, "edges_for_plan")
    edges, users = spark.table("edges_for_plan"), spark.range(9).withColumnRenamed("id", "follower_id")
    plan = edges.join(users.hint("merge"), "follower_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_audience_counts_each_follower_once(spark, tmp_dir):
    requests = [(1, 2), (2, 1), (3, 1), (4, 4), (5, 3)]
    spark.createDataFrame([(i, a, b, "follow", i) for i, (a, b) in enumerate(requests)],
                          "event_id long, follower_id long, followee_id long, action string, event_ms long").write.parquet(f"{tmp_dir}/follow_events.parquet")
    spark.createDataFrame([("1_5", 1, 5), ("3_1", 3, 1), ("3_9", 3, 9)], "post_key string, author_id long, posted_ms long").write.parquet(
        f"{tmp_dir}/posts.parquet")
    found = feed.feed_author_audience(spark, tmp_dir, "edges_by_hand").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 5, 2, 1, 1), (2, 0, None, 1, 1, 1), (3, 2, 9, 1, 0, 0), (4, 0, None, 1, 1, 0)]


def test_only_arriving_partitions_are_replaced(spark, tmp_dir):
    def load(rows):
        found = replace_partitions(spark.createDataFrame(rows, "x string, batch int"), "replaced_parts", tmp_dir, "batch")
        return sorted(map(tuple, found.collect()))

    assert load([("a", 1), ("b", 1), ("c", 2)]) == [("a", 1), ("b", 1), ("c", 2)]
    assert load([("d", 1), ("e", 3)]) == [("c", 2), ("d", 1), ("e", 3)]
    assert load([("d", 1), ("e", 3)]) == [("c", 2), ("d", 1), ("e", 3)]


def test_speaker_turns_of_a_channel(spark, tmp_dir):
    # Made-up chat: two senders, a line without a sender, and a turn that midnight ends.
    at = dt.datetime(2026, 3, 1, 23, 59)
    lines = [(1, 0, "Ann", "Ops", "a"), (2, 0, "Ann", "Ops", ""), (3, 1, None, "Ops", "b"), (4, 2, "Ann", "Ops", "c\u00e9"), (5, 90, "Ann", "Ops", "d"), (6, 0, "Ann", "ops", "e")]
    spark.createDataFrame([(i, at + dt.timedelta(seconds=s), w, c, t) for i, s, w, c, t in lines],
                          "line_id long, sent_ts timestamp_ntz, sender string, channel string, line string").write.parquet(f"{tmp_dir}/text_lines.parquet")
    found = text.chat_speaker_turns(spark, tmp_dir).select("channel", F.dayofmonth("day"), "turn", "sender", "lines", "text").collect()
    assert set(map(tuple, found)) == {("Ops", 1, 1, "Ann", 2, "a\n"), ("Ops", 1, 2, None, 1, "b"), ("Ops", 1, 3, "Ann", 1, "c\u00e9"),
                                      ("Ops", 2, 1, "Ann", 1, "d"), ("ops", 1, 1, "Ann", 1, "e")}


def offsets(*rows):
    return pa.RecordBatch.from_pylist([dict(zip(("file", "topic", "partition", "offset"), r)) for r in rows],
                                      pa.schema([("file", "string"), ("topic", "string"), ("partition", "int32"), ("offset", "int64")]))


def test_runs_of_offsets_go_on_across_batches():
    batches = [offsets(("f", "t", 0, 1), ("f", "t", 0, 2)), offsets(("f", "t", 0, 3), ("f", "t", 0, 7)), offsets(), offsets(("g", "t", 1, 8))]
    runs = [tuple(r.values()) for b in ev.offset_runs(iter(batches)) for r in b.to_pylist()]
    assert runs == [("f", "t", 0, 1, 3), ("f", "t", 0, 7, 7), ("g", "t", 1, 8, 8)]
    for wrong in (("f", "t", 0, 1), ("f", "t", 1, 9)):
        with pytest.raises(ValueError):
            list(ev.offset_runs(iter([batches[0], offsets(wrong)])))


def test_one_partition_is_stored_by_many_tasks(spark, tmp_dir):
    records = spark.range(0, 1000).where("id not in (500, 501)").selectExpr("'t' AS topic", "3 AS partition", "id AS offset")
    ev.write_by_offset(records, tmp_dir + "/out", 4, segment=100)
    stored = spark.read.schema("offset long, topic string, partition int").parquet(tmp_dir + "/out")
    assert stored.select("_metadata.file_path").distinct().count() > 1
    assert list(map(tuple, ev.offset_gaps(stored).collect())) == [("t", 3, 500, 501, 2)]


def test_broken_messages_are_kept_as_they_arrived(spark, tmp_dir):
    good = ['{"id":1,"agent":{"host":"h"},"body":"a \\"b\\"\\t\U0001f600"}', '{"id":2,"body":""}']
    bad = ['{"id":3,"body":"x"', "", "[]", "no json"]
    found = events.read_messages(spark.createDataFrame([(m,) for m in good + bad], "message string"), f"{tmp_dir}/out")
    assert sorted(map(tuple, found.collect())) == [(1, ("h", None), 'a "b"\t\U0001f600'), (2, None, "")]
    assert {r["message"] for r in spark.read.parquet(f"{tmp_dir}/out").where("not intact").collect()} == set(bad)


class FailingStore(FolderStore):
    """Breaks off in the middle of every part whose number is even."""

    def put(self, name, batches):
        def broken():
            yield next(batches)
            raise OSError("connection lost")

        return super().put(name, broken() if int(name[5:11]) % 2 == 0 else batches)


def test_a_part_that_failed_midway_is_delivered_once(spark, tmp_dir):
    posts = spark.range(2000).selectExpr("cast(id AS string) AS post_key", "if(id % 3 = 0, null, '') AS content")
    path = f"{tmp_dir}/store"
    with pytest.raises(Exception, match="connection lost"):
        deliver_once(posts, FailingStore(path), "post_key", 8)
    for shuffled in (posts, posts.repartition(5)):
        assert deliver_once(shuffled, FolderStore(path), "post_key", 8) == 2000
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == sorted(map(tuple, posts.collect()), key=str)
    with pytest.raises(ValueError):
        deliver_once(posts, FolderStore(path), "post_key", 9)


def test_the_busiest_minute_may_cross_hours(spark):
    start = dt.datetime(2026, 3, 1, 10, 59, 30)
    requests = [("a", s) for s in (0, 20, 59, 59, 60, 5000)] + [("b", 0), ("b", 200)]
    table = spark.createDataFrame([(ip, start + dt.timedelta(seconds=s)) for ip, s in requests], "ip string, ts timestamp")
    found = {r["ip"]: tuple(r)[1:] for r in logs.busiest_spans(table, "ip", "ts").collect()}
    assert found == {"a": (6, 4, start), "b": (2, 1, start)}
