"""Message-topic jobs over broker-shaped ``topic_records`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.parsing import utf8_or_null
from rill.operators import events as ev
from rill.session import scratch_path
from rill.tables import read_table

# Partitions read from a given start offset: (topic, partition, start).
START_OFFSETS = [("lines", 0, 100), ("clicks", 3, 50)]
ASSIGN_PARTITIONS = 4


def _records(spark: SparkSession, root: str, once: bool = True) -> DataFrame:
    df = read_table(spark, root, "topic_records")
    return ev.one_per_offset(df) if once else df


_ONCE_CTE = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records)
"""


def topic_offset_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: the offset to resume from and records read."""
    return ev.offset_progress(_records(spark, root, once=False))


TOPIC_OFFSET_PROGRESS_SQL = """
SELECT topic, partition, (max("offset") + 1)::BIGINT AS next_offset, count(DISTINCT "offset")::BIGINT AS records
FROM topic_records GROUP BY topic, partition
"""


def topic_offset_range(spark: SparkSession, root: str) -> DataFrame:
    """Records of the listed partitions from their start offsets on."""
    starts = spark.createDataFrame(START_OFFSETS, "topic string, partition int, start long")
    kept = ev.one_per_offset(ev.from_offsets(_records(spark, root, once=False), starts))
    return kept.select("topic", "partition", "offset", "ts", utf8_or_null("value").alias("value"))


TOPIC_OFFSET_RANGE_SQL = _ONCE_CTE + """
SELECT topic, partition, "offset", ts, try(decode(value)) AS value FROM r
WHERE (topic = 'lines' AND partition = 0 AND "offset" >= 100) OR (topic = 'clicks' AND partition = 3 AND "offset" >= 50)
"""


def topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Records with key and value as UTF-8 text."""
    return ev.decode_records(_records(spark, root)).select("topic", "partition", "offset", "ts", "key", "value")


TOPIC_DECODE_SQL = _ONCE_CTE + """
SELECT topic, partition, "offset", ts, try(decode(key)) AS key, try(decode(value)) AS value FROM r
"""


def event_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each record's value rewritten as ``<epoch ms of its ts>,<value>``."""
    r = _records(spark, root)
    return r.select("topic", "partition", "offset", ev.stamp(utf8_or_null("value"), F.col("ts")).alias("stamped"))


EVENT_STAMP_SQL = _ONCE_CTE + """
SELECT topic, partition, "offset", epoch_ms(ts)::VARCHAR || ',' || try(decode(value)) AS stamped FROM r
"""


def event_assign_partition(spark: SparkSession, root: str, partitions: int = ASSIGN_PARTITIONS) -> DataFrame:
    """Target partition for every outgoing record: by key hash, with keyless
    records spread by a hash of their origin (topic, partition, offset)."""
    r = _records(spark, root)
    target = ev.assign_partition(F.col("key"), partitions, [F.col("topic"), F.col("partition"), F.col("offset")])
    return r.select("topic", "partition", "offset", utf8_or_null("key").alias("key"), target.alias("target_partition"))


def topic_gap_audit(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Lay the records out in files by topic partition and offset, check the files, and
    report every gap in the offsets."""
    records = _records(spark, root)
    out_path = out_path or scratch_path(spark, "topic_segments")
    ev.write_by_offset(records, out_path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ev.offset_gaps(spark.read.schema(records.schema).parquet(out_path))


TOPIC_GAP_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset" AS o FROM topic_records),
n AS (SELECT topic, partition, o, lead(o) OVER (PARTITION BY topic, partition ORDER BY o) AS following FROM r)
SELECT topic, partition, o + 1 AS first_missing, following - 1 AS last_missing, following - o - 1 AS missing FROM n WHERE following > o + 1
"""
