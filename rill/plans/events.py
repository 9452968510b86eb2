"""Collector and producer-side jobs over ``ingest_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import events as ev
from rill.session import scratch_path
from rill.sources.catalog import publish_table
from rill.tables import read_table

WRAP_PREFIX = "<<"
WRAP_SUFFIX = ">>"


def _events(spark: SparkSession, root: str, once: bool = True) -> DataFrame:
    df = read_table(spark, root, "ingest_events")
    return df.dropDuplicates(["event_id"]) if once else df


def event_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each event tagged ``letter`` / ``number`` from its first character,
    keeping an existing type header otherwise."""
    e = _events(spark, root)
    return e.select("event_id", ev.classify_type(F.col("body"), F.col("headers")).alias("type"), "body")


_EVENTS_CTE = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM ingest_events)
"""

EVENT_CLASSIFY_SQL = _EVENTS_CTE + """
SELECT event_id,
       CASE WHEN regexp_matches(body, '^[a-z]') THEN 'letter' WHEN regexp_matches(body, '^[0-9]') THEN 'number'
            ELSE headers['type'] END AS type,
       body
FROM e
"""


def event_route(spark: SparkSession, root: str) -> DataFrame:
    """Each event's topic: ``first`` if the body contains ``hello``, else ``second``."""
    e = _events(spark, root)
    return e.select("event_id", ev.route_topic(F.col("body")).alias("topic"))


EVENT_ROUTE_SQL = _EVENTS_CTE + """
SELECT event_id, CASE WHEN contains(body, 'hello') THEN 'first' ELSE 'second' END AS topic FROM e
"""


def event_wrap(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Every delivered body wrapped in ``<<`` and ``>>``, also written to a
    text folder."""
    e = _events(spark, root, once=False)
    wrapped = e.select("event_id", ev.wrap(F.col("body"), WRAP_PREFIX, WRAP_SUFFIX).alias("wrapped"))
    out_path = out_path or scratch_path(spark, "wrapped_events")
    wrapped.select(F.col("wrapped").alias("value")).write.text(out_path)
    return wrapped


EVENT_WRAP_SQL = "SELECT event_id, '<<' || body || '>>' AS wrapped FROM ingest_events"


def classified_and_routed(spark: SparkSession, root: str) -> DataFrame:
    e = _events(spark, root)
    return e.select("event_id", "received_ts", ev.route_topic(F.col("body")).alias("topic"),
                    ev.classify_type(F.col("body"), F.col("headers")).alias("type"), "body")


def ingest_to_topics(spark: SparkSession, root: str, table: str = "ingest_by_topic",
                     out_root: str | None = None) -> DataFrame:
    """Each event once, classified and routed, published as a catalog table
    with one folder per topic. A rerun writes a new version and repoints
    the table, so readers never see duplicates."""
    out_root = out_root or scratch_path(spark, "ingest_by_topic")
    publish_table(spark, classified_and_routed(spark, root), table, out_root, partition_by=["topic"])
    return spark.table(table).select("event_id", "received_ts", "topic", "type", "body")


INGEST_TO_TOPICS_SQL = _EVENTS_CTE + """
SELECT event_id, received_ts,
       CASE WHEN contains(body, 'hello') THEN 'first' ELSE 'second' END AS topic,
       CASE WHEN regexp_matches(body, '^[a-z]') THEN 'letter' WHEN regexp_matches(body, '^[0-9]') THEN 'number'
            ELSE headers['type'] END AS type,
       body
FROM e
"""


def event_outcome_counts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Send every delivered event through a chain of transforms (type tag,
    topic route, wrap) and count outcomes: a record whose transformed value
    is empty (an empty body) is a failed send; the rest are written to one
    folder per topic. Returns one row of success and failure counts."""
    chain = [
        lambda d: ev.with_type_header(d),
        lambda d: d.withColumn("topic", ev.route_topic(F.col("body"))),
        lambda d: d.withColumn("value", F.when(F.col("body") != "", ev.wrap(F.col("body"), WRAP_PREFIX, WRAP_SUFFIX))),
    ]
    records = _events(spark, root, once=False)
    for step in chain:
        records = records.transform(step)
    out_path = out_path or scratch_path(spark, "sent_events")
    records.where(F.col("value").isNotNull()).select("topic", "value").write.partitionBy("topic").text(out_path)
    return records.agg(F.count_if(F.col("value").isNotNull()).alias("successes"),
                       F.count_if(F.col("value").isNull()).alias("failures"))


EVENT_OUTCOME_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE body <> '')::BIGINT AS successes, count(*) FILTER (WHERE body = '')::BIGINT AS failures
FROM ingest_events
"""


ARCHIVED = "event_id long, received_ts timestamp, headers map<string,string>, body string, day date"
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def ingest_json_archive(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Archive every ingest event once as a JSON line in a folder per UTC day, reload
    the archive, and fail if it does not hold as many events as were written."""
    out_path = out_path or scratch_path(spark, "ingest_archive")
    events = read_table(spark, root, "ingest_events").select("event_id", "received_ts", "headers", "body")
    (events.dropDuplicates(["event_id"]).withColumn("day", F.to_date("received_ts"))
     .write.partitionBy("day").option("timestampFormat", JSON_TIME).option("ignoreNullFields", False).json(out_path))
    archive = spark.read.schema(ARCHIVED).option("timestampFormat", JSON_TIME).option("mode", "FAILFAST").json(out_path)
    written, reloaded = events.select("event_id").distinct().count(), archive.count()
    if written != reloaded:
        raise RuntimeError(f"{written} events were written to {out_path}, but {reloaded} reloaded")
    header = {name: F.try_element_at("headers", F.lit(name)).alias(name) for name in ("host", "source", "type")}
    return archive.select("event_id", "received_ts", "day", *header.values(),
                          F.coalesce(F.when(F.col("headers").isNotNull(), F.size("headers")), F.lit(0)).alias("header_count"), "body")


INGEST_JSON_ARCHIVE_SQL = """
SELECT DISTINCT event_id, received_ts, received_ts::DATE AS day, headers['host'] AS host, headers['source'] AS source,
       headers['type'] AS type, coalesce(cardinality(headers), 0)::INT AS header_count, body
FROM ingest_events
"""


MESSAGE = "id long, agent struct<host: string, source: string>, body string, broken string"


def read_messages(messages: DataFrame, out_path: str) -> DataFrame:
    """Typed nested rows (event_id, agent, body) from JSON ``messages``, one text column.

    One pass writes both kinds below ``out_path``: messages that parse, typed, in
    ``intact=true``, and all others as they arrived in ``intact=false``.
    """
    text = messages.columns[0]
    parsed = messages.select(F.from_json(text, MESSAGE, {"columnNameOfCorruptRecord": "broken"}).alias("m"), text)
    intact = F.col("m.id").isNotNull() & F.col("m.broken").isNull()
    rows = parsed.select(intact.alias("intact"), *(F.when(intact, F.col(f"m.{c}")).alias(n) for c, n in
                                                   (("id", "event_id"), ("agent", "agent"), ("body", "body"))),
                         F.when(~intact, F.col(text)).alias("message"))
    rows.write.partitionBy("intact").parquet(out_path)
    return messages.sparkSession.read.schema(rows.schema).parquet(out_path).where("intact").select("event_id", "agent", "body")
