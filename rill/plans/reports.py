"""Reports that bring several tables together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.parsing import int_or_null
from rill.operators import logs
from rill.plans.cells import CELLS_TO_ROWS_SQL, cells_to_rows
from rill.plans.clicks import CLICK_PARSE_SQL, valid_views
from rill.plans.logs import LOG_PARSE_TYPED_SQL
from rill.plans.roster import ROSTER_UPSERT_SQL, roster_upsert
from rill.sources import catalog
from rill.tables import read_table, table_path

RAW_TABLES = ["access_log", "page_views", "text_lines", "members", "posts", "follow_events", "cell_mutations",
              "roster_lines", "ratings"]
DAILY_COUNTS = ["requests", "bytes", "server_errors", "views", "chat_lines", "posts"]


def site_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, errors and active users per UTC day over web log, page views, chat and posts."""
    requests = logs.parse_access_log(read_table(spark, root, "access_log").select("line_id", "line"))
    views = valid_views(spark, root, True).select(F.to_date("view_ts").alias("day"), "user_id")
    chat = read_table(spark, root, "text_lines").select(F.to_date("sent_ts").alias("day"))
    posts = read_table(spark, root, "posts").select(
        F.to_date(F.timestamp_millis("posted_ms")).alias("day"), F.col("author_id").alias("user_id"))
    one = F.count(F.lit(1))
    by_source = [
        requests.groupBy(F.to_date("event_ts").alias("day")).agg(
            one.alias("requests"), F.sum("bytes").alias("bytes"),
            F.count_if(F.col("status").between(500, 599)).alias("server_errors")),
        views.groupBy("day").agg(one.alias("views")),
        chat.groupBy("day").agg(one.alias("chat_lines")),
        posts.groupBy("day").agg(one.alias("posts")),
        views.union(posts).groupBy("day").agg(F.countDistinct("user_id").alias("active_users")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), by_source)
    return together.groupBy("day").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in [*DAILY_COUNTS, "active_users"]])


SITE_DAILY_REPORT_SQL = f"""
WITH req AS ({LOG_PARSE_TYPED_SQL}), vw AS ({CLICK_PARSE_SQL}), a AS (
  SELECT event_ts::DATE AS day, 'r' AS kind, bytes, status, NULL::BIGINT AS id FROM req
  UNION ALL SELECT view_ts::DATE, 'v', NULL, NULL, user_id FROM vw WHERE view_ts IS NOT NULL
  UNION ALL SELECT sent_ts::DATE, 'c', NULL, NULL, NULL FROM text_lines
  UNION ALL SELECT epoch_ms(posted_ms)::DATE, 'p', NULL, NULL, author_id FROM posts
)
SELECT day, count(*) FILTER (kind = 'r') AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, count(*) FILTER (kind = 'v') AS views,
       count(*) FILTER (kind = 'c') AS chat_lines, count(*) FILTER (kind = 'p') AS posts,
       count(DISTINCT id) AS active_users
FROM a GROUP BY day
"""


def student_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Compare the students of the roster files with those of the cell store and name
    the columns in which they disagree."""
    columns = ["name", "sex", "age", "department"]
    roster = roster_upsert(spark, root).select(F.col("student_id").cast("string").alias("student"), F.struct(*columns).alias("roster"))
    cells = cells_to_rows(spark, root).select(F.col("row_key").alias("student"), F.struct(
        "name", F.upper(F.trim("sex")).alias("sex"), int_or_null(F.col("age")).alias("age"), "department").alias("cells"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"roster.{c}").eqNullSafe(F.col(f"cells.{c}")), c) for c in columns]))
    both = F.col("roster").isNotNull() & F.col("cells").isNotNull()
    fields = F.when(both, differing).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("cells").isNull(), "roster only").when(F.col("roster").isNull(), "cells only")
              .when(F.size("fields") == 0, "same").otherwise("different"))
    return roster.join(cells, "student", "full").withColumn("fields", fields).select("student", status.alias("status"), "fields")


STUDENT_RECONCILE_SQL = f"""
WITH r AS ({ROSTER_UPSERT_SQL}), k AS ({CELLS_TO_ROWS_SQL}), c AS (
  SELECT row_key, name, upper(trim(sex)) AS sex, department,
         CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN try_cast(trim(age) AS INT) END AS age FROM k
), j AS (
  SELECT coalesce(row_key, student_id::VARCHAR) AS student, row_key, student_id, list_filter([
           CASE WHEN r.name IS DISTINCT FROM c.name THEN 'name' END, CASE WHEN r.sex IS DISTINCT FROM c.sex THEN 'sex' END,
           CASE WHEN r.age IS DISTINCT FROM c.age THEN 'age' END,
           CASE WHEN r.department IS DISTINCT FROM c.department THEN 'department' END], lambda x: x IS NOT NULL) AS diff
  FROM r FULL JOIN c ON row_key = student_id::VARCHAR
)
SELECT student, CASE WHEN row_key IS NULL THEN 'roster only' WHEN student_id IS NULL THEN 'cells only'
                     WHEN len(diff) = 0 THEN 'same' ELSE 'different' END AS status,
       CASE WHEN row_key IS NULL OR student_id IS NULL THEN [] ELSE diff END AS fields
FROM j
"""


def catalog_profile(spark: SparkSession, root: str, database: str = "raw_tables") -> DataFrame:
    """Register the raw tables in a catalog database and profile every column: rows,
    nulls and exact distinct values. Each column is scanned once and on its own, and
    its repeated values are combined before the shuffle."""
    catalog.create_database(spark, database)
    for name in RAW_TABLES:
        catalog.external_table(spark, f"{database}.{name}", table_path(root, name))
    profiles = []
    for table in spark.catalog.listTables(database):
        if table.name not in RAW_TABLES:
            continue
        rows = spark.table(f"{database}.{table.name}")
        for position, column in enumerate(spark.catalog.listColumns(f"{database}.{table.name}"), 1):
            values = rows.select(F.col(f"`{column.name}`").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
            profiles.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(table.name).alias("table_name"), F.lit(column.name).alias("column_name"),
                     F.lit(position).alias("position"), "row_count", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, profiles)
