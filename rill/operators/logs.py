"""Access-log statistics and typed parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.functions.parsing import access_log_matches, access_log_time, byte_count, with_access_log_fields


def _f(name: str):
    return F.col(f"_f_{name}")


def parse_access_log(lines: DataFrame, text_col: str = "line", keep=("line_id",), keep_unparsed: bool = False) -> DataFrame:
    """Typed request rows for the lines that match the access-log pattern.

    ``user`` and ``referer`` of ``-`` become null, as do ``-`` bytes; the
    bracketed time is converted to UTC with its own offset. Lines that do
    not match are left out, or with ``keep_unparsed`` kept with a false
    ``parsed`` flag, null fields and their raw ``line`` (null on parsed rows),
    so one pass can write both the typed rows and the quarantine.
    """
    staged = with_access_log_fields(lines, text_col)
    request_parts = F.split(_f("request"), " ", -1)
    ok = F.col("_ok")

    def on_ok(c):
        return F.when(ok, c)

    cols = [
        *keep,
        on_ok(_f("ip")).alias("ip"),
        on_ok(F.when(_f("user") != "-", _f("user"))).alias("user"),
        on_ok(access_log_time(_f("time"))).alias("event_ts"),
        on_ok(F.get(request_parts, 0)).alias("method"),
        on_ok(F.get(request_parts, 1)).alias("path"),
        on_ok(_f("status").cast("int")).alias("status"),
        on_ok(byte_count(_f("bytes"))).alias("bytes"),
        on_ok(F.when(_f("referer") != "-", _f("referer"))).alias("referer"),
        on_ok(_f("agent")).alias("agent"),
    ]
    if keep_unparsed:
        return staged.select(*cols, ok.alias("parsed"), F.when(~ok, F.col(text_col)).alias("line"))
    return staged.where(ok).select(*cols)


def unparsed_access_log(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines that do not match the access-log pattern, as they are."""
    return lines.where(~access_log_matches(text_col))


def log_stats(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(ip, user, request) -> (requests, bytes)``.

    A line whose user is ``-`` keeps its bytes but its key is all null, and
    lines that do not parse join that same null group with 0 bytes. The
    grouping is a partial aggregate before the shuffle, so a hot client
    costs one row per task.
    """
    staged = with_access_log_fields(lines, text_col)
    ok = F.col("_ok")
    keyed = ok & (_f("user") != "-")
    rows = staged.select(
        F.when(keyed, _f("ip")).alias("ip"),
        F.when(keyed, _f("user")).alias("user"),
        F.when(keyed, _f("request")).alias("request"),
        F.when(ok, F.coalesce(byte_count(_f("bytes")), F.lit(0))).otherwise(F.lit(0)).alias("_bytes"),
    )
    return rows.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_bytes").cast("long").alias("bytes"))


def status_by_hour(parsed: DataFrame) -> DataFrame:
    """Per UTC hour and status class (``2xx``...): requests, bytes (``-`` as
    0) and distinct client ips."""
    return (parsed
            .withColumn("hour", F.date_trunc("hour", "event_ts"))
            .withColumn("status_class", F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")))
            .groupBy("hour", "status_class")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
                 F.countDistinct("ip").alias("distinct_ips")))


def busiest_spans(requests: DataFrame, key: str, ts: str, seconds: int = 60, bucket: int = 3600) -> DataFrame:
    """Per ``key``: all its requests, and the ``seconds`` with most of them, wherever they
    begin (the earliest of equal ones): (key, requests, peak, peak_start).

    Requests are counted by second first. Each hour of a key is searched on its own,
    with the first seconds of the next hour as guests, so a very busy key is
    shared out by hours.
    """
    per_second = requests.groupBy(key, F.unix_seconds(ts).alias("second")).agg(F.count("*").alias("n"))
    hour = F.floor(F.col("second") / bucket)
    visits = F.array(hour, F.floor((F.col("second") - seconds + 1) / bucket))
    seen = per_second.withColumn("own", hour).withColumn("hour", F.explode(F.array_distinct(visits)))
    ahead = Window.partitionBy(key, "hour").orderBy("second").rangeBetween(0, seconds - 1)
    spans = seen.withColumn("span", F.sum("n").over(ahead)).where("hour = own")
    best = spans.groupBy(key).agg(F.sum("n").alias("requests"), F.min(F.struct((-F.col("span")).alias("fewest"), "second")).alias("best"))
    return best.select(key, "requests", (-F.col("best.fewest")).alias("peak"), F.timestamp_seconds("best.second").alias("peak_start"))
