"""Clickstream jobs over ``page_views``: parsing with quarantine, windowed
counts, error rates, audiences, sessions and per-zip / per-user rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.operators import clickstream as cs
from rill.operators.ranking import top_n_per_group
from rill.operators.sessions import sessionize
from rill.plans.sqlwin import bucket, window_starts
from rill.session import scratch_path
from rill.tables import read_table

VIEW_COLUMNS = ["view_id", "view_ts", "url", "status", "zip", "user_id"]


def parsed_views(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered view once (redeliveries are identical copies), parsed."""
    views = read_table(spark, root, "page_views").dropDuplicates(["view_id"])
    return cs.parse_views(views)


def valid_views(spark: SparkSession, root: str, with_time: bool = False) -> DataFrame:
    v = parsed_views(spark, root).where("valid").select(*VIEW_COLUMNS)
    return v.where(F.col("view_ts").isNotNull()) if with_time else v


_VIEWS_SQL = """
WITH d AS (SELECT DISTINCT view_id, view_ts, line FROM page_views),
p AS (SELECT view_id, view_ts, string_split(line, chr(9)) AS f FROM d),
v AS (
  SELECT view_id, view_ts, f[1] AS url, try_cast(f[2] AS INT) AS status, f[3] AS zip,
         try_cast(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND f[1] <> ''
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS INT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
), vt AS (SELECT * FROM v WHERE view_ts IS NOT NULL)
"""


def click_parse(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Typed views (each view once) written as a table; malformed lines go
    with their view_id to a quarantine folder. One pass writes both,
    partitioned by the ``valid`` flag: ``valid=true`` is the typed table,
    ``valid=false`` the quarantine (view_id and line). Returns the typed
    table."""
    views = read_table(spark, root, "page_views").dropDuplicates(["view_id"])
    parsed = cs.parse_views(views, keep=("view_id", "view_ts", "line"))
    out_path = out_path or scratch_path(spark, "views_parsed")
    parsed = parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    parsed.write.partitionBy("valid").parquet(out_path)
    return spark.read.schema(parsed.schema).parquet(out_path).where("valid").select(*VIEW_COLUMNS)


def quarantined_views(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The quarantine written by ``click_parse``: view_id and raw line."""
    return spark.read.parquet(f"{parsed_path}/valid=false").select("view_id", "line")


CLICK_PARSE_SQL = _VIEWS_SQL + "SELECT * FROM v"


def click_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL per one-hour tumbling window."""
    return cs.windowed_counts(valid_views(spark, root, True), "view_ts", "1 hour", by=["url"])


CLICK_PAGE_COUNTS_SQL = _VIEWS_SQL + f"""
SELECT {bucket('view_ts', 3600)} AS window_start, url, count(*)::BIGINT AS views FROM vt GROUP BY 1, 2
"""


def click_sliding_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL over one-hour windows sliding every ten minutes."""
    return cs.windowed_counts(valid_views(spark, root, True), "view_ts", "1 hour", "10 minutes", by=["url"])


CLICK_SLIDING_PAGE_COUNTS_SQL = _VIEWS_SQL + f"""
, w AS (SELECT unnest({window_starts('view_ts', 3600, 600)}) AS window_start, url FROM vt)
SELECT window_start, url, count(*)::BIGINT AS views FROM w GROUP BY 1, 2
"""


def click_error_rate(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Share of non-200 views per zip over 30-minute windows every 10
    minutes, flagged at ``threshold`` (inclusive)."""
    return cs.error_rates(valid_views(spark, root, True), "view_ts", "30 minutes", "10 minutes", "zip",
                          threshold=threshold)


CLICK_ERROR_RATE_SQL = _VIEWS_SQL + f"""
, w AS (SELECT unnest({window_starts('view_ts', 1800, 600)}) AS window_start, zip, status FROM vt)
SELECT window_start, zip, count(*)::BIGINT AS views, count(*) FILTER (WHERE status <> 200)::BIGINT AS errors,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) AS error_rate,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) >= 0.05 AS flagged
FROM w GROUP BY 1, 2
"""


def click_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per one-hour window sliding every 15 minutes."""
    return cs.distinct_per_window(valid_views(spark, root, True), "view_ts", "1 hour", "15 minutes")


CLICK_ACTIVE_USERS_SQL = _VIEWS_SQL + f"""
, w AS (SELECT unnest({window_starts('view_ts', 3600, 900)}) AS window_start, user_id FROM vt)
SELECT window_start, count(DISTINCT user_id)::BIGINT AS active_users FROM w GROUP BY 1
"""


def click_known_users(spark: SparkSession, root: str, per_hour: int = 10) -> DataFrame:
    """Per hour, the first ``per_hour`` views (by time, then id) made by
    directory members, with the member's name."""
    views = valid_views(spark, root, True)
    members = read_table(spark, root, "members").select("user_id", "name")
    joined = views.join(members, "user_id").withColumn("window_start", F.window("view_ts", "1 hour").start)
    first = top_n_per_group(joined, ["window_start"], [F.col("view_ts"), F.col("view_id")], per_hour, "seen")
    return first.select("window_start", F.col("seen").cast("int"), "view_id", "user_id", "name")


CLICK_KNOWN_USERS_SQL = _VIEWS_SQL + f"""
SELECT window_start, seen::INT AS seen, view_id, user_id, name FROM (
  SELECT {bucket('vt.view_ts', 3600)} AS window_start, vt.view_id, vt.user_id, m.name,
         row_number() OVER (PARTITION BY {bucket('vt.view_ts', 3600)} ORDER BY vt.view_ts, vt.view_id) AS seen
  FROM vt JOIN members m ON vt.user_id = m.user_id
) WHERE seen <= 10
"""


def click_user_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's views grouped into sessions split by more than ``gap`` of
    inactivity."""
    s = sessionize(valid_views(spark, root, True), "user_id", "view_ts", gap, "2 hours", distinct_of="url")
    return s.select("user_id", "session_start", "session_end", "duration_ms",
                    F.col("events").alias("views"), F.col("distinct").cast("long").alias("distinct_urls"))


SESSIONS_SQL = """
, dts AS (SELECT DISTINCT {key}, {ts} FROM {src}),
g AS (
  SELECT *, CASE WHEN lag({ts}) OVER (PARTITION BY {key} ORDER BY {ts}) IS NULL
                   OR epoch_us({ts}) - epoch_us(lag({ts}) OVER (PARTITION BY {key} ORDER BY {ts})) > {gap_us}
                 THEN 1 ELSE 0 END AS brk
  FROM dts
), sids AS (
  SELECT {key}, {ts},
         sum(brk) OVER (PARTITION BY {key} ORDER BY {ts} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
), s AS (SELECT e.*, sids.sid FROM {src} e JOIN sids USING ({key}, {ts}))
"""

CLICK_USER_SESSIONS_SQL = _VIEWS_SQL + SESSIONS_SQL.format(ts="view_ts", key="user_id", gap_us=1800 * 10**6,
                                                            src="vt") + """
SELECT user_id, min(view_ts) AS session_start, max(view_ts) AS session_end,
       ((epoch_us(max(view_ts)) - epoch_us(min(view_ts))) // 1000)::BIGINT AS duration_ms,
       count(*)::BIGINT AS views, count(DISTINCT url)::BIGINT AS distinct_urls
FROM s GROUP BY user_id, sid
"""


def zip_top_urls(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed URLs of every zip code."""
    counts = valid_views(spark, root).groupBy("zip", "url").agg(F.count(F.lit(1)).alias("views"))
    top = top_n_per_group(counts, ["zip"], [F.col("views").desc(), F.col("url")], n)
    return top.select("zip", F.col("rank").cast("int"), "url", "views")


ZIP_TOP_URLS_SQL = _VIEWS_SQL + """
SELECT zip, rank::INT AS rank, url, views FROM (
  SELECT zip, url, views, row_number() OVER (PARTITION BY zip ORDER BY views DESC, url) AS rank
  FROM (SELECT zip, url, count(*)::BIGINT AS views FROM v GROUP BY zip, url)
) WHERE rank <= 3
"""


def user_url_mode(spark: SparkSession, root: str) -> DataFrame:
    """Each user's view count and most viewed URL (smallest URL on a tie)."""
    return cs.mode_with_total(valid_views(spark, root), "user_id", "url", "views", "top_url")


USER_URL_MODE_SQL = _VIEWS_SQL + """
, c AS (SELECT user_id, url, count(*) AS n FROM v GROUP BY user_id, url)
SELECT user_id, sum(n)::BIGINT AS views, arg_min(url, (-n, url)) AS top_url FROM c GROUP BY user_id
"""


def member_views(spark: SparkSession, root: str) -> DataFrame:
    """Every valid view by a directory member with the member's name. The
    planner broadcasts the directory when its size in bytes allows."""
    members = read_table(spark, root, "members").select("user_id", "name")
    views = valid_views(spark, root)
    return views.join(members, "user_id").select("view_id", "user_id", "name", "url", "view_ts")


MEMBER_VIEWS_SQL = _VIEWS_SQL + """
SELECT v.view_id, v.user_id, m.name, v.url, v.view_ts FROM v JOIN members m ON v.user_id = m.user_id
"""


def click_page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors move from one page to the next within a session, and how
    many of them do; null stands for outside the session."""
    moves = cs.page_transitions(valid_views(spark, root, True))
    return moves.groupBy("from_url", "to_url").agg(F.count("*").alias("moves"), F.countDistinct("user_id").alias("users"))


CLICK_PAGE_TRANSITIONS_SQL = _VIEWS_SQL + """
, o AS (
  SELECT user_id, url, view_ts, lag(url) OVER w AS before, lag(view_ts) OVER w AS before_ts,
         lead(url) OVER w AS after, lead(view_ts) OVER w AS after_ts
  FROM vt WINDOW w AS (PARTITION BY user_id ORDER BY view_ts, view_id)
), m AS (
  SELECT user_id, CASE WHEN epoch_us(view_ts) - epoch_us(before_ts) <= 1800000000 THEN before END AS from_url, url AS to_url FROM o
  UNION ALL
  SELECT user_id, url, NULL FROM o WHERE after_ts IS NULL OR epoch_us(after_ts) - epoch_us(view_ts) > 1800000000
)
SELECT from_url, to_url, count(*)::BIGINT AS moves, count(DISTINCT user_id)::BIGINT AS users FROM m GROUP BY 1, 2
"""


def active_days(spark: SparkSession, root: str) -> DataFrame:
    """(user_id, day) for every valid view with a time, redeliveries included: they add no days."""
    views = cs.parse_views(read_table(spark, root, "page_views")).where("valid AND view_ts IS NOT NULL")
    return views.select("user_id", F.to_date("view_ts").alias("day"))


def user_active_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's longest run of consecutive active days."""
    return active_days(spark, root).groupBy("user_id").agg(cs.day_runs("day").alias("days")).select("user_id", "days.*")


USER_ACTIVE_STREAKS_SQL = _VIEWS_SQL + """
, a AS (SELECT DISTINCT user_id, view_ts::DATE AS day FROM vt),
i AS (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS island FROM a),
r AS (SELECT user_id, count(*) AS days, min(day) AS run_start, max(day) AS run_end FROM i GROUP BY user_id, island)
SELECT user_id, sum(days)::BIGINT AS active_days, count(*) AS runs, max(days) AS longest_run,
       arg_min(run_start, (-days, run_start)) AS run_start, arg_min(run_end, (-days, run_start)) AS run_end
FROM r GROUP BY user_id
"""


def click_retention(spark: SparkSession, root: str) -> DataFrame:
    """For the new visitors of each day, how many come back on each later day."""
    days = active_days(spark, root).groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    later = days.select("first_day", F.explode("days").alias("day")).groupBy(
        "first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    everyone = F.first("users").over(Window.partitionBy("first_day").orderBy("days_later"))
    return later.select("first_day", "days_later", "users", (F.col("users") / everyone).alias("share"))


CLICK_RETENTION_SQL = _VIEWS_SQL + """
, a AS (SELECT DISTINCT user_id, view_ts::DATE AS day FROM vt),
f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM a)
, n AS (SELECT first_day, (day - first_day)::INT AS days_later, count(*) AS users FROM f GROUP BY ALL)
SELECT *, users / first(users) OVER (PARTITION BY first_day ORDER BY days_later) AS share FROM n
"""
