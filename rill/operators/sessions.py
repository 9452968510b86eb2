"""Gap-based sessions (a new session starts when the gap to the previous
event exceeds ``gap``; a gap of exactly ``gap`` continues the session).

Sessions are cut in two levels so that no key has to be sorted whole in one
task: first inside each (key, time bucket) group, with buckets several gaps
long, then the buckets (one row for each) are linked where a session goes
on across their edge. The result is exactly that of sorting each key's
events and cutting at every gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _seconds(expr: str) -> int:
    n, unit = expr.split()
    mult = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
            "day": 86400, "days": 86400}[unit]
    return int(n) * mult


def sessionize(events: DataFrame, key: str, ts: str, gap: str = "30 minutes", bucket: str = "2 hours",
               distinct_of: str | None = None) -> DataFrame:
    """``(key, session_start, session_end, events[, distinct])`` per session.

    ``gap`` and ``bucket`` are durations such as ``"30 minutes"``; the bucket
    must be at least the gap. ``distinct_of`` optionally names a column whose
    distinct values are counted per session.
    """
    gap_us = _seconds(gap) * 1_000_000
    bucket_us = _seconds(bucket) * 1_000_000
    if bucket_us < gap_us:
        raise ValueError("bucket must be at least as long as the gap")
    of = F.col(distinct_of) if distinct_of else F.lit(None)
    ev = events.where(F.col(ts).isNotNull()).select(key, F.unix_micros(F.col(ts)).alias("_us"), of.alias("_of"))
    # Key and bucket as one struct, so that a missing key also finds its own buckets in the join.
    ev = ev.select(F.struct(key, F.floor(F.col("_us") / bucket_us).alias("_b")).alias("_at"), "_us", "_of")

    # Level 1: sessions inside each (key, bucket), known by their start.
    inside = Window.partitionBy("_at").orderBy("_us")
    before = F.lag("_us").over(inside)
    ev = ev.withColumn("_new", F.when(before.isNull() | (F.col("_us") - before > gap_us), F.col("_us")))
    ev = ev.withColumn("_start", F.max("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))

    # Level 2: where a bucket's first piece goes on from an earlier bucket, it takes that session's start.
    buckets = ev.groupBy("_at").agg(F.min("_start").alias("_first"), F.max("_start").alias("_last"), F.max("_us").alias("_end"))
    buckets = buckets.select("_at.*", "_first", "_last", "_end")
    across = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_goes_on", F.coalesce(F.col("_first") - F.lag("_end").over(across) <= gap_us, F.lit(False)))
    opened = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_first")), F.col("_last"))
    buckets = buckets.withColumn("_from", F.max(opened).over(across.rowsBetween(Window.unboundedPreceding, -1)))
    links = buckets.where("_goes_on").select(F.struct(key, "_b").alias("_at"), "_first", "_from")
    start = F.when(F.col("_start") == F.col("_first"), F.col("_from")).otherwise(F.col("_start"))
    ev = ev.join(links, "_at", "left").select(f"_at.{key}", start.alias("_start"), "_of", F.col("_us").alias("_end"), F.lit(1).alias("_n"))

    if distinct_of:
        ev = ev.groupBy(key, "_start", "_of").agg(F.max("_end").alias("_end"), F.sum("_n").alias("_n"))
    sessions = ev.groupBy(key, "_start").agg(F.max("_end").alias("_end"), F.sum("_n").alias("events"), F.count("_of").alias("_distinct"))
    return sessions.select(
        key,
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        ((F.col("_end") - F.col("_start")) / 1000).cast("long").alias("duration_ms"),
        "events",
        *([F.when(F.col(key).isNotNull(), F.col("_distinct")).alias("distinct")] if distinct_of else []))
