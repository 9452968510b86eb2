"""Event enrichment and routing before delivery: tagging, topic routing,
wrapping, time stamps and partition assignment, all as column
expressions over ``(headers map<string,string>, body string)`` or
broker-shaped ``(topic, partition, offset, ts, key, value)`` rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.functions.parsing import utf8_or_null
from rill.operators.ranking import partition_and_sort


def classify_type(body: Column, headers: Column, strict_bounds: bool = False) -> Column:
    """``letter`` when the body starts with a lower-case ASCII letter,
    ``number`` when it starts with a digit, else the existing ``type``
    header (null if absent). An empty body keeps the header. With
    ``strict_bounds`` the end letters and digits (a, z, 0, 9) are left
    unclassified, as an exclusive range check would do."""
    letters, digits = ("[b-y]", "[1-8]") if strict_bounds else ("[a-z]", "[0-9]")
    return (F.when(body.rlike(f"^{letters}"), F.lit("letter"))
            .when(body.rlike(f"^{digits}"), F.lit("number"))
            .otherwise(F.try_element_at(headers, F.lit("type"))))


def with_type_header(df: DataFrame, body: str = "body", headers: str = "headers") -> DataFrame:
    """Write the classification into the ``type`` header, keeping the others."""
    t = classify_type(F.col(body), F.col(headers))
    others = F.map_filter(F.col(headers), lambda k, v: k != F.lit("type"))
    return df.withColumn(headers, F.when(t.isNull(), F.col(headers)).otherwise(
        F.map_concat(others, F.create_map(F.lit("type"), t))))


def route_topic(body: Column, term: str = "hello", hit: str = "first", miss: str = "second") -> Column:
    """``hit`` when the body contains ``term`` (exact, case-sensitive)."""
    return F.when(body.contains(F.lit(term)), F.lit(hit)).otherwise(F.lit(miss))


def wrap(body: Column, prefix: str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), body, F.lit(suffix))


def stamp(value: Column, clock: Column) -> Column:
    """``<epoch milliseconds of clock>,<value>``; null when the value is null."""
    return F.when(value.isNotNull(), F.concat(F.unix_millis(clock).cast("string"), F.lit(","), value))


def assign_partition(key: Column, partitions: int, spread: list[Column] | None = None) -> Column:
    """Target partition from the key hash (``pmod(murmur3(key), n)``);
    records without a key are spread evenly by hashing ``spread`` columns
    (for example topic, partition and offset) instead. The hash is Spark's,
    not the broker client's; omit the column to let the broker choose."""
    keyed = F.pmod(F.hash(key), F.lit(partitions))
    if spread:
        keyless = F.pmod(F.xxhash64(*spread), F.lit(partitions)).cast("int")
    else:
        keyless = F.pmod(F.floor(F.rand(0) * partitions), F.lit(partitions)).cast("int")
    return F.when(key.isNotNull(), keyed).otherwise(keyless).cast("int")


def decode_records(df: DataFrame) -> DataFrame:
    """Broker records with ``key`` and ``value`` decoded as UTF-8 text (null
    for null or invalid bytes)."""
    return df.withColumns({"key": utf8_or_null("key"), "value": utf8_or_null("value")})


def one_per_offset(df: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; redelivered records are copies."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def offset_progress(df: DataFrame) -> DataFrame:
    """Resume position per (topic, partition): last offset + 1, and the
    number of distinct offsets read."""
    return df.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.countDistinct("offset").alias("records"))


def from_offsets(df: DataFrame, starts: DataFrame) -> DataFrame:
    """Records of the partitions listed in ``starts(topic, partition,
    start)`` at or after their start offset. The start table has one row
    per listed partition, so it is broadcast."""
    return (df.join(F.broadcast(starts), ["topic", "partition"])
            .where(F.col("offset") >= F.col("start")).drop("start"))


def write_by_offset(records: DataFrame, path: str, parts: int, segment: int = 1_000_000) -> None:
    """Store records in files of one topic partition each, in offset order.

    Offsets are dealt to ``parts`` tasks in segments, so that a partition with most of
    the records is written by many. Dealing and sorting take one shuffle.
    """
    target = F.xxhash64("topic", "partition", F.expr(f"offset div {segment}"))
    sorted_parts = partition_and_sort(records, parts, target, "topic", "partition", "offset")
    sorted_parts.write.partitionBy("topic", "partition").parquet(path)


def offset_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The unbroken runs of offsets in rows (file, topic, partition, offset) that come file
    by file. The last run stays open until the next batch shows how it goes on. Offsets
    of a file that do not ascend, or belong to several partitions, are an error."""
    names, schema = ["file", "topic", "partition", "first", "last"], None
    run: list | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        offset = batch["offset"].to_numpy()
        same = offset[1:] == offset[:-1] + 1
        for column in ("file", "topic", "partition"):
            code = batch[column].dictionary_encode().indices.to_numpy()
            same &= code[1:] == code[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        ends = np.append(starts[1:], len(offset)) - 1
        done = []
        keys = (batch[column].take(pa.array(starts)).to_pylist() for column in ("file", "topic", "partition"))
        for *key, first, last in zip(*keys, offset[starts].tolist(), offset[ends].tolist()):
            if run and run[0] == key[0] and (run[:3] != key or first <= run[4]):
                raise ValueError(f"{key[0]} is not in offset order at {first}, or holds several partitions")
            if run and run[:3] == key and first == run[4] + 1:
                run[4] = last
            else:
                if run:
                    done.append(run)
                run = [*key, first, last]
        schema = pa.schema([(n, batch.schema.field(n if n in batch.schema.names else "offset").type) for n in names])
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema)
    if run:
        yield pa.RecordBatch.from_pylist([dict(zip(names, run))], schema)


def offset_gaps(stored: DataFrame) -> DataFrame:
    """(topic, partition, first_missing, last_missing, missing) for records stored by
    ``write_by_offset``. One pass over the files finds their runs of offsets; only these are
    shuffled and compared."""
    rows = stored.select(F.col("_metadata.file_path").alias("file"), "topic", "partition", "offset")
    runs = rows.mapInArrow(offset_runs, "file string, topic string, partition int, first long, last long")
    before = F.lag("last").over(Window.partitionBy("topic", "partition").orderBy("first"))
    gaps = runs.withColumn("before", before).where("first > before + 1")
    return gaps.select("topic", "partition", F.expr("before + 1").alias("first_missing"), F.expr("first - 1").alias("last_missing"),
                       F.expr("first - before - 1").alias("missing"))
