"""Page-view lines (``url<TAB>status<TAB>zip<TAB>user_id``) and their
windowed metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _int_field(s, kind: str):
    return F.when(s.rlike(r"^[+-]?\d+\z"), s.try_cast(kind))


def parse_views(views: DataFrame, text_col: str = "line", keep=("view_id", "view_ts")) -> DataFrame:
    """Typed views plus a ``valid`` flag: exactly four tab fields, integer
    status and user id, non-empty url. The zip code stays text."""
    f = F.split(F.col(text_col), "\t", -1)
    status = _int_field(F.get(f, 1), "int")
    user = _int_field(F.get(f, 3), "long")
    valid = ((F.size(f) == 4) & (F.get(f, 0) != "") & status.isNotNull() & user.isNotNull())
    return views.select(
        *keep, F.get(f, 0).alias("url"), status.alias("status"), F.get(f, 2).alias("zip"),
        user.alias("user_id"), F.coalesce(valid, F.lit(False)).alias("valid"))


def windowed_counts(views: DataFrame, ts: str, size: str, slide: str | None = None, by=(),
                    count_col: str = "views") -> DataFrame:
    """Rows per (window, by...) over epoch-aligned half-open windows;
    windows without rows give nothing."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (views.groupBy(w.alias("_w"), *by).agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("_w.start").alias("window_start"), *by, count_col))


def error_rates(views: DataFrame, ts: str, size: str, slide: str, by: str = "zip", ok_status: int = 200,
                threshold: float = 0.05) -> DataFrame:
    """Per window and ``by``: views, non-OK views, their share as a double,
    and ``flagged`` when the share reaches ``threshold``."""
    agg = (views.groupBy(F.window(ts, size, slide).alias("_w"), by)
           .agg(F.count(F.lit(1)).alias("views"),
                F.count_if(F.col("status") != ok_status).alias("errors")))
    rate = (F.col("errors") / F.col("views")).cast("double")
    return agg.select(F.col("_w.start").alias("window_start"), by, "views", "errors",
                      rate.alias("error_rate"), (rate >= threshold).alias("flagged"))


def distinct_per_window(views: DataFrame, ts: str, size: str, slide: str, of: str = "user_id",
                        out: str = "active_users") -> DataFrame:
    """Exact number of distinct ``of`` values per window: de-duplicate
    (window, value) pairs first, then count, so every step is a partial
    aggregate and no window's value set is gathered in one place."""
    pairs = views.select(F.window(ts, size, slide).alias("_w"), of).distinct()
    return pairs.groupBy("_w").agg(F.count(F.lit(1)).alias(out)).select(
        F.col("_w.start").alias("window_start"), out)


def mode_with_total(df: DataFrame, key: str, value: str, total_col: str = "views", mode_col: str = "top") -> DataFrame:
    """Per key: row count and the most frequent value (smallest value on a
    tie). Counts per (key, value) combine partially before any shuffle."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.sum("_n").cast("long").alias(total_col),
        F.min_by(value, F.struct((-F.col("_n")).alias("a"), F.col(value).alias("b"))).alias(mode_col))


def page_transitions(views: DataFrame, gap_minutes: int = 30, bucket_hours: int = 2) -> DataFrame:
    """``(user_id, from_url, to_url)`` for every move within a session; entries come
    from null and exits go to null. A gap of more than ``gap_minutes`` ends a session.

    Views are put in order within (user, time bucket), and the ends of the buckets are
    then joined up, so that a busy user is never sorted whole in one task.
    """
    at = F.struct(F.unix_micros("view_ts").alias("us"), "view_id", "url")
    views = views.select("user_id", at.alias("to")).withColumn("bucket", F.floor(F.col("to.us") / (bucket_hours * 3_600_000_000)))
    inside = views.withColumn("from", F.lag("to").over(Window.partitionBy("user_id", "bucket").orderBy("to")))
    ends = views.groupBy("user_id", "bucket").agg(F.min("to").alias("first"), F.max("to").alias("last"))
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    across = ends.select("user_id", F.lag("last").over(by_user).alias("from"), F.col("first").alias("to"))
    final = ends.groupBy("user_id").agg(F.max("last").alias("from")).withColumn("to", F.lit(None).cast(ends.schema["last"].dataType))
    steps = inside.where("from IS NOT NULL").select("user_id", "from", "to").unionByName(across).unionByName(final)
    move = F.struct(F.col("from.url").alias("from_url"), F.col("to.url").alias("to_url"))
    leave = F.struct(F.col("from.url").alias("from_url"), F.lit(None).cast("string").alias("to_url"))
    enter = F.struct(F.lit(None).cast("string").alias("from_url"), F.col("to.url").alias("to_url"))
    apart = F.coalesce(F.col("to.us") - F.col("from.us") > gap_minutes * 60_000_000, F.lit(False))
    return steps.select("user_id", F.inline(F.when(apart, F.array(leave, enter)).otherwise(F.array(move))))


def day_runs(day: str) -> Column:
    """Aggregate over dates: how many there are, and their longest run without a day
    between (the earliest of equal ones).

    Use it like any aggregate: ``df.groupBy("user_id").agg(day_runs("day"))``. Its
    buffer is the set of dates, which tasks fill on their own and Spark merges. The result
    is (active_days, runs, longest_run, run_start, run_end), null without dates.
    """
    days = F.array_sort(F.collect_set(day))
    nothing = F.lit(None).cast("date")

    def length(start: Column, end: Column) -> Column:
        return F.coalesce(F.datediff(end, start) + 1, F.lit(0))

    def extend(seen: Column, today: Column) -> Column:
        goes_on = F.coalesce(F.date_add(seen["last"], 1) == today, F.lit(False))
        first = F.when(goes_on, seen["first"]).otherwise(today)
        longer = length(first, today) > length(seen["run_start"], seen["run_end"])
        return F.struct(F.when(goes_on, seen["runs"]).otherwise(seen["runs"] + 1).alias("runs"), first.alias("first"), today.alias("last"),
                        F.when(longer, first).otherwise(seen["run_start"]).alias("run_start"),
                        F.when(longer, today).otherwise(seen["run_end"]).alias("run_end"))

    none_yet = F.struct(F.lit(0).cast("long").alias("runs"), *(nothing.alias(c) for c in ("first", "last", "run_start", "run_end")))
    return F.when(F.size(days) > 0, F.aggregate(days, none_yet, extend, lambda seen: F.struct(
        F.size(days).cast("long").alias("active_days"), seen["runs"].alias("runs"),
        length(seen["run_start"], seen["run_end"]).cast("long").alias("longest_run"),
        seen["run_start"].alias("run_start"), seen["run_end"].alias("run_end"))))
