"""Streaming sources.

Files: ``rill.tables.read_table_stream`` reads a table folder with its
declared schema. Brokers and sockets: the readers below return Spark's
standard Kafka and socket rows; they need the Kafka connector on the
classpath or a reachable socket, which a local test environment may lack.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str] | None = None,
                assign: dict[str, list[int]] | None = None, starting_offsets: str | dict = "earliest",
                options: dict | None = None) -> DataFrame:
    """Broker records ``(key, value, topic, partition, offset, timestamp,
    ...)``, subscribing to ``topics`` or assigning explicit partitions.
    Offsets are tracked in the query checkpoint, so a restarted query
    resumes after the last committed batch."""
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if assign:
        r = r.option("assign", json.dumps(assign))
    else:
        r = r.option("subscribe", ",".join(topics or []))
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps(starting_offsets)
    r = r.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load()


def broker_rows_as_records(df: DataFrame) -> DataFrame:
    """Rename the broker source's ``timestamp`` to the ``ts`` used by the
    topic-record jobs."""
    return df.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value")


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str | None = None, checkpoint: str | None = None,
                options: dict | None = None):
    """Send ``(key, value[, topic, partition])`` rows to the broker: a
    batch write for a batch DataFrame, a started query for a stream. The
    producer settings (acks, retries, batching) pass through ``options`` as
    ``kafka.<setting>``; delivery is at least once."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
    if topic:
        opts["topic"] = topic
    if df.isStreaming:
        w = df.writeStream.format("kafka").options(**opts)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.start()
    df.write.format("kafka").options(**opts).save()
    return None


def read_socket(spark: SparkSession, host: str, port: int, include_timestamp: bool = False) -> DataFrame:
    """Lines from a text socket (testing only: not replayable)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", include_timestamp).load())
