"""Counter totals carried in ingest event bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators.counters import counter_entries, keyed_totals
from rill.session import scratch_path
from rill.sources.files import write_accepted
from rill.tables import read_table

# Counter names that always appear in the totals, starting at zero.
SEED_COUNTERS = ("CLICK", "VIEW", "BUY")


def keyed_counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals by upper-cased counter name over each delivered event once."""
    events = read_table(spark, root, "ingest_events").select("event_id", "body").dropDuplicates(["event_id"])
    return keyed_totals(spark, counter_entries(events, "body"), SEED_COUNTERS)


KEYED_COUNTER_TOTALS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, body FROM ingest_events),
e AS (SELECT unnest(string_split(body, ';')) AS entry FROM ev),
p AS (SELECT string_split(entry, ':') AS parts FROM e),
ok AS (SELECT upper(trim(parts[1])) AS name, trim(parts[2])::BIGINT AS cnt
       FROM p WHERE len(parts) = 2 AND regexp_full_match(trim(parts[2]), '[0-9]+'))
SELECT name, sum(cnt)::BIGINT AS total FROM (
  SELECT name, cnt FROM ok
  UNION ALL SELECT 'CLICK', 0 UNION ALL SELECT 'VIEW', 0 UNION ALL SELECT 'BUY', 0
) GROUP BY name
"""


def ingest_load_report(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Load the counter entries of all events into a table (event_id, name, count) and
    report how many were accepted and rejected. The counts come with the write; nothing
    is read a second time."""
    own = spark.newSession()
    events = read_table(own, root, "ingest_events").select("event_id", "body").dropDuplicates(["event_id"])
    entries = events.select("event_id", F.posexplode(F.split("body", ";", -1)).alias("place", "entry"))
    parts = F.split("entry", ":", -1)
    count = F.when(F.size(parts) == 2, F.regexp_extract(F.get(parts, 1), r"^ *([0-9]{1,9}) *\z", 1))
    entries = entries.select("event_id", "place", F.upper(F.trim(F.get(parts, 0))).alias("name"), count.try_cast("int").alias("count"))
    accepted = F.col("count").isNotNull()
    report = write_accepted(entries, accepted, out_path or scratch_path(spark, "counter_entries"), {
        "events": F.count_if(F.col("place") == 0), "entries": F.count("*"),
        "accepted": F.count_if(accepted), "rejected": F.count_if(~accepted)})
    return spark.createDataFrame([tuple(report.values())], "events long, entries long, accepted long, rejected long")


INGEST_LOAD_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT event_id, body FROM ingest_events),
e AS (SELECT unnest(string_split(body, ';')) AS entry FROM ev),
a AS (SELECT len(string_split(entry, ':')) = 2 AND regexp_full_match(trim(string_split(entry, ':')[2]), '[0-9]{1,9}') AS ok FROM e)
SELECT (SELECT count(*) FROM ev) AS events, count(*) AS entries, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected FROM a
"""
