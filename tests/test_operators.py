"""Operator cases on small rows built here, including nulls, duplicates,
ties and boundary values, checked against hand-computed or brute-force
answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rill.functions import extensions, scalar
from rill.functions.text import split_tokens
from rill.operators import aggregates, cells, clickstream, events, feed, graph, joins, logs, ranking
from rill.operators.sessions import sessionize


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_java_style_split_and_dropping_empties(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (" ",), (" x",), (None,)], "s string")
    java = [r[0] for r in df.select(split_tokens("s", " ", drop_empty=False)).collect()]
    assert java == [["a", "", "b"], [""], [], ["", "x"], None]
    kept = [r[0] for r in df.select(split_tokens("s", " ")).collect()]
    assert kept == [["a", "b"], [], [], ["x"], None]


def test_group_top_n_keeps_ties_as_separate_values(spark):
    data = [("class2", v) for v in (1, 13, 7, 4, 10)] + [("class3", v) for v in (2, 11, 14, 5, 8)] + \
           [("class4", v) for v in (12, 15, 6, 3, 9)] + [("tie", 5), ("tie", 5), ("small", 1)]
    df = spark.createDataFrame(data, "k string, v int")
    out = ranking.top_n_lists(df, ["k"], [F.col("v").desc()], 3, ["v"])
    got = {r["k"]: r["v"] for r in out.collect()}
    assert got == {"class2": [13, 10, 7], "class3": [14, 11, 8], "class4": [15, 12, 9], "tie": [5, 5], "small": [1]}


def test_global_position_matches_python_sort(spark):
    random.seed(3)
    data = [(random.randint(0, 50), f"w{random.randint(0, 400)}") for _ in range(3000)]
    df = spark.createDataFrame(data, "c int, w string").distinct().repartition(7)
    out = ranking.with_global_position(spark, df, ["c", "w"])
    got = [(r["position"], r["c"], r["w"]) for r in out.orderBy("position").collect()]
    expected = [(i + 1, c, w) for i, (c, w) in enumerate(sorted(set(data)))]
    assert got == expected


def test_two_level_max_then_sum(spark):
    df = spark.createDataFrame([(0, "a", 1), (0, "a", 2), (1, "a", 4), (1, "b", 3), (2, "b", 1), (2, "b", 5)],
                               "bucket int, key string, value int")
    out = aggregates.two_level(df, "key", "bucket", "value")
    assert rows(out) == [("a", 6), ("b", 8)]


def test_cogroup_list_sizes(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, "p"), (1, "q"), (3, "r"), (3, "s")], "k int, v string")
    c = spark.createDataFrame([(1, "m"), (1, "n"), (3, "o"), (3, "t"), (4, "u")], "k int, v string")
    out = aggregates.cogroup({"a": (a, "k", F.col("v")), "b": (b, "k", F.col("v")), "c": (c, "k", F.col("v"))})
    sizes = {r["key"]: (len(r["a"]), len(r["b"]), len(r["c"])) for r in out.collect()}
    assert sizes == {1: (1, 2, 2), 2: (1, 0, 0), 3: (0, 2, 2), 4: (0, 0, 1)}


def test_joins_multiply_duplicates_and_null_safe_option(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "n")], "key int, l string")
    right = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (None, 0)], "key int, r int")
    assert joins.inner(left, right, "key").count() == 4
    assert joins.inner(left, right, "key", null_safe=True).count() == 5
    assert joins.left_outer(left, right, "key").where("r IS NULL").count() == 1
    assert rows(joins.anti(left, right, "key")) == [(None, "n")]
    assert joins.anti(left, right, "key", null_safe=True).count() == 0


def test_set_operations(spark):
    a = spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "value int")
    b = spark.createDataFrame([(v,) for v in (3, 4, 5, 6)], "value int")
    assert aggregates.union_all(a, b).count() == 8
    assert rows(aggregates.intersect(a, b)) == [(3,), (4,)]
    assert aggregates.union_distinct(a, b).count() == 6


def test_limits_and_secondary_sort(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([2, 7, 1, 8, 3])], "pos int, value int")
    assert [r["value"] for r in ranking.first_rows(df, 3, "pos").collect()] == [2, 7, 1]
    assert [r["value"] for r in ranking.top_k(df, ["value"], 3).collect()] == [1, 2, 3]
    pts = [(12, 23), (12, 34), (23, 34), (23, 45), (45, 23), (56, 23)]
    shuffled = spark.createDataFrame(random.Random(1).sample(pts, len(pts)), "first int, second int")
    assert [tuple(r) for r in ranking.sort_secondary(shuffled, "first", "second").collect()] == pts


def test_mode_breaks_ties_by_lowest_value(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (2, "z"), (2, "z"), (3, "b"), (3, "a"), (3, None)],
                               "id int, action string")
    top = clickstream.mode_with_total(df.where("action IS NOT NULL"), "id", "action", "views", "top")
    assert rows(top) == [(1, 3, "x"), (2, 2, "z"), (3, 2, "a")]


def test_code_point_length_twins(spark):
    df = spark.createDataFrame([("a😀",), ("",), (None,), ("é",)], "s string")
    fn = extensions.register_str_len(spark)
    arrow = extensions.register_code_point_length(spark)
    got = df.select(F.call_function(fn, "s"), F.call_function(arrow, "s"), F.length("s")).collect()
    assert [tuple(r) for r in got] == [(2, 2, 2), (0, 0, 0), (None, None, None), (1, 1, 1)]


def test_add_constant_overloads(spark):
    extensions.register_add_constant(spark)
    assert tuple(spark.sql("SELECT add_five(1), add_five(1, 2)").first()) == (6, 8)


def test_udaf_twins_and_udtfs(spark):
    emp = spark.createDataFrame([("a", 3000), ("b", 4500), ("c", 3500), ("d", 4000), ("e", None)], "name string, salary long")
    assert emp.agg(extensions.pandas_mean("salary")).first()[0] == 3750.0

    def zero():
        return {"total": 0, "n": 0}

    def reduce_rows(buf, pdf):
        v = pdf["salary"].dropna()
        return {"total": buf["total"] + int(v.sum()), "n": buf["n"] + int(len(v))}

    def merge(a, b):
        return {"total": a["total"] + b["total"], "n": a["n"] + b["n"]}

    def finish(k, buf):
        return {"dept": k, "mean": buf["total"] / buf["n"] if buf["n"] else None}

    typed = extensions.typed_aggregate(emp.withColumn("dept", F.lit("x")).repartition(3), "dept", zero, reduce_rows,
                                       merge, finish, "dept string, total long, n long", "dept string, mean double")
    assert rows(typed) == [("x", 3750.0)]
    extensions.register_split_words(spark)
    spark.createDataFrame([("a b  c",), (None,)], "t string").createOrReplaceTempView("udtf_lines")
    words = spark.sql("SELECT w.word FROM udtf_lines, LATERAL split_words(t, ' ') w").collect()
    assert [r[0] for r in words] == ["a", "b", "c"]
    pairs_df = spark.createDataFrame([("a,b-c,d-e,f",)], "s string").select(extensions.word_pairs("s"))
    assert rows(pairs_df) == [("a", "b"), ("c", "d")]


def test_access_log_user_dash_and_bytes_dash(spark):
    base = '10.1.1.1 - {u} [01/Mar/2026:01:00:00 +0100] "GET /x HTTP/1.1" 200 {b} "-" "agent"'
    lines = [base.format(u='"BOB"', b=315), base.format(u='"BOB"', b=306), base.format(u="-", b=10),
             base.format(u="al", b="-"), "not a log line", ""]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    got = {(r["ip"], r["user"], r["request"]): (r["requests"], r["bytes"]) for r in logs.log_stats(df).collect()}
    assert got == {("10.1.1.1", '"BOB"', "GET /x HTTP/1.1"): (2, 621), (None, None, None): (3, 10),
                   ("10.1.1.1", "al", "GET /x HTTP/1.1"): (1, 0)}
    parsed = logs.parse_access_log(df).orderBy("line_id").collect()
    assert parsed[0]["event_ts"] == dt.datetime(2026, 3, 1, 0, 0) and parsed[3]["bytes"] is None


def test_pagerank_four_nodes(spark):
    links = [("A", d) for d in "ABCD"] + [("B", d) for d in "ABC"] + [("C", d) for d in "AB"] + [("D", "A")]
    df = spark.createDataFrame(links, "src string, dst string")
    got = {r["node"]: round(r["rank"], 6) for r in graph.pagerank(spark, df, 10).collect()}
    assert got == {"A": 1.559958, "B": 1.150802, "C": 0.80765, "D": 0.48159}


def test_closure_on_a_cycle_and_branches(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {(r["src"], r["dst"]): r["depth"] for r in graph.transitive_closure(spark, df, "a", "b").collect()}
    nodes = {1, 2, 3, 4, 5}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    expected = {}
    for s in nodes:
        frontier, seen, d = {s}, {}, 0
        while frontier:
            d += 1
            nxt = set()
            for x in frontier:
                for y in adj.get(x, ()):
                    if (s, y) not in expected:
                        expected[(s, y)] = d
                        nxt.add(y)
            frontier = nxt
    assert got == expected


def test_sessions_over_many_buckets_with_missing_keys_and_values(spark):
    rnd = random.Random(8)
    events = [(k, dt.datetime(1969, 12, 31) + dt.timedelta(minutes=m), rnd.choice(["x", "y", "z", None]))
              for k in (None, 1, 2) for m in sorted(rnd.choices(range(4000), k=330))]
    events += [(3, dt.datetime(2026, 1, 1), None), (3, dt.datetime(2026, 1, 1), None), (3, None, "x"), (4, None, "x")]
    expected, last = [], None
    for k, at, value in (e for e in events if e[1]):
        if last and last[0] == k and at - last[2] <= dt.timedelta(minutes=30):
            last[2], last[3], last[4] = at, last[3] + 1, last[4] | {value}
        else:
            last = [k, at, at, 1, {value}]
            expected.append(last)
    found = sessionize(spark.createDataFrame(events, "key long, ts timestamp, value string").repartition(5), "key", "ts", distinct_of="value")
    got = {(r["key"], r["session_start"]): (r["session_end"], r["events"], r["distinct"]) for r in found.collect()}
    assert len(got) == len(expected) > 20 and max(e[2] - e[1] for e in expected) > dt.timedelta(hours=6)
    assert got == {(k, a): (b, n, len(v - {None}) if k else None) for k, a, b, n, v in expected}


def test_sessions_sort_the_events_twice_at_most(spark):
    events = spark.range(9).selectExpr("id AS key", "timestamp_seconds(id) AS ts", "string(id) AS value")
    plan = sessionize(events, "key", "ts", distinct_of="value")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 2 and plan.count("Join") == 1


def test_sessions_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 3, 1)
    events = []
    t = t0
    for _ in range(800):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 200]))
        events.append(("hot", t))
    for k in range(20):
        t = t0
        for _ in range(10):
            t += dt.timedelta(minutes=rnd.choice([10, 30, 40]))
            events.append((f"k{k}", t))
    df = spark.createDataFrame(events, "key string, ts timestamp")
    got = rows(sessionize(df, "key", "ts", "30 minutes", "2 hours").select("key", "session_start", "events"))
    expected = []
    by = {}
    for k, ts in events:
        by.setdefault(k, []).append(ts)
    for k, tss in by.items():
        tss.sort()
        start, n, prev = tss[0], 1, tss[0]
        for x in tss[1:]:
            if x - prev > dt.timedelta(minutes=30):
                expected.append((k, start, n))
                start, n = x, 0
            n += 1
            prev = x
        expected.append((k, start, n))
    assert got == sorted(expected)


def test_error_rate_flags_exactly_five_percent(spark):
    ts = dt.datetime(2026, 3, 1, 0, 1)
    views = [(ts, "z1", 404)] + [(ts, "z1", 200)] * 19 + [(ts, "z2", 200)] * 20
    df = spark.createDataFrame(views, "view_ts timestamp, zip string, status int")
    out = {(r["window_start"], r["zip"]): r["flagged"] for r in
           clickstream.error_rates(df, "view_ts", "30 minutes", "10 minutes").collect()}
    assert len(out) == 6 and all(v for (w, z), v in out.items() if z == "z1") and not any(
        v for (w, z), v in out.items() if z == "z2")


def test_event_classification_bounds(spark):
    bodies = ["a", "z", "0", "9", "A", "_x", "", "hello"]
    df = spark.createDataFrame([(b, {"type": "preset"} if b == "A" else {}) for b in bodies],
                               "body string, headers map<string,string>")
    inclusive = [r[0] for r in df.select(events.classify_type(F.col("body"), F.col("headers"))).collect()]
    strict = [r[0] for r in df.select(events.classify_type(F.col("body"), F.col("headers"), True)).collect()]
    assert inclusive == ["letter", "letter", "number", "number", "preset", None, None, "letter"]
    assert strict == [None, None, None, None, "preset", None, None, "letter"]
    routed = [r[0] for r in df.select(events.route_topic(F.col("body"))).collect()]
    assert routed == ["second"] * 7 + ["first"]


def test_column_value_filter_uses_latest_version(spark):
    data = [("student", "1", "info", "department", 1, "CS"), ("student", "1", "info", "department", 2, "MA"),
            ("student", "1", "info", "name", 1, "x"), ("student", "2", "info", "name", 1, "y"),
            ("student", "3", "info", "department", 5, "CS")]
    versions = spark.createDataFrame(data, "table_name string, row_key string, family string, qualifier string, ts long, value string")
    latest = cells.latest(versions)
    keep = cells.filter_column_value(latest, "info", "department", F.col("value") == "CS")
    assert sorted({r["row_key"] for r in keep.collect()}) == ["2", "3"]
    only = cells.filter_column_value(latest, "info", "department", F.col("value") == "CS", filter_if_missing=True)
    assert sorted({r["row_key"] for r in only.collect()}) == ["3"]


def test_feed_scenario_and_exact_author_match(spark):
    posts = [("1001_1", 1001, 1, "p1"), ("1003_2", 1003, 2, "p2"), ("1001_3", 1001, 3, "p3"),
             ("1003_4", 1003, 4, "p4"), ("1001_5", 1001, 5, "p5"), ("1003_6", 1003, 6, "p6"), ("11_7", 11, 7, "q")]
    posts_df = spark.createDataFrame(posts, "post_key string, author_id long, posted_ms long, content string")
    edges = spark.createDataFrame([(1002, 1001, 0), (1002, 1003, 0), (1002, 1, 0)],
                                  "follower_id long, followee_id long, since_ms long")

    def home(e):
        return [r["content"] for r in feed.home_feed(e, posts_df, 2).orderBy("position").collect()]

    # The newest two posts of each followed author, the whole feed newest
    # first; author 11's post never matches a follow of author 1.
    assert home(edges) == ["p6", "p5", "p4", "p3"]
    dropped = feed.unfollow(edges, spark.createDataFrame([(1002, 1003)], "follower_id long, followee_id long"))
    assert home(dropped) == ["p5", "p3"]
    again = feed.follow(dropped, spark.createDataFrame([(1002, 1003, 9)], "follower_id long, followee_id long, since_ms long"))
    assert home(again) == ["p6", "p5", "p4", "p3"]


def test_string_and_map_helpers(spark):
    df = spark.createDataFrame([("k:v:w", {"a": "1"})], "s string, m map<string,string>")
    r = df.select(scalar.before(F.col("s"), ":"), scalar.after(F.col("s"), ":"),
                  scalar.map_put(F.col("m"), "a", F.lit("2")), scalar.map_get(F.col("m"), "zz")).first()
    assert tuple(r) == ("k", "v:w", {"a": "2"}, None)


def test_salted_sum_equals_plain_sum(spark):
    data = [("hot", 1)] * 500 + [(f"k{i}", i) for i in range(50)]
    df = spark.createDataFrame(data, "key string, value long")
    assert rows(aggregates.salted_group_sum(df, "key", "value")) == rows(df.groupBy("key").agg(F.sum("value")))


def test_ordered_concat(spark):
    df = spark.createDataFrame([("w", 2, "b"), ("w", 1, "a"), ("w", 3, "c")], "k string, t int, v string")
    assert rows(aggregates.ordered_concat(df, "k", "v", "t")) == [("w", "a-b-c")]


def test_window_rows_and_duration_checks(spark):
    import pytest

    from rill.streaming import windows

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 7), "x")], "ts timestamp, w string")
    starts = sorted(r["window_start"].minute for r in windows.window_rows(df, "ts", "15 minutes", "5 minutes").collect())
    assert starts == [0, 5, 55]
    with pytest.raises(ValueError):
        windows.window_counts(df, "ts", "3 seconds", "5 seconds")


def test_maintained_inbox_equals_joined_feed(spark):
    rnd = random.Random(11)
    edges = spark.createDataFrame(
        sorted({(f, a, 0) for f in range(1, 8) for a in rnd.sample(range(1, 6), 3) if f != a}),
        "follower_id long, followee_id long, since_ms long")
    posts = [(f"{a}_{t}", a, t, "x") for t in range(1, 40) for a in [rnd.randint(1, 5)]]
    inbox = spark.createDataFrame([], "follower_id long, author_id long, posted_ms long, post_key string")
    for start in range(0, len(posts), 10):
        batch = spark.createDataFrame(posts[start:start + 10], "post_key string, author_id long, posted_ms long, content string")
        inbox = feed.publish(inbox, edges, batch, per_author=2)
    all_posts = spark.createDataFrame(posts, "post_key string, author_id long, posted_ms long, content string")
    joined = feed.home_feed(edges, all_posts, 2).select("follower_id", "author_id", "posted_ms", "post_key")
    assert rows(inbox) == rows(joined)


def test_sample_with_replacement_is_seeded_and_drawn_from_the_rows(spark):
    from rill.operators.sampling import sample_with_replacement

    df = spark.createDataFrame([(i, f"r{i}") for i in range(20)], "id long, v string")
    a = sample_with_replacement(df, 50, 7, "id")
    b = sample_with_replacement(df, 50, 7, "id")
    got = sorted((r["draw"], r["id"]) for r in a.collect())
    assert len(got) == 50 and got == sorted((r["draw"], r["id"]) for r in b.collect())
    assert {i for _, i in got} <= set(range(20)) and len({i for _, i in got}) < 50
