"""Loading the input tables and their declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Event-time
columns are stored without a zone; they are UTC wall-clock values and are
loaded as ``timestamp`` so windows and hour buckets are epoch-aligned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.session import use_utc

# Declared schemas of the tables that are also read as streams.
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("sent_ts", T.TimestampNTZType()),
    T.StructField("sender", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])
PAGE_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("view_ts", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
INGEST_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "page_views": PAGE_VIEWS,
    "topic_records": TOPIC_RECORDS,
    "ingest_events": INGEST_EVENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def zoned(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamps into UTC ``timestamp`` columns, in place."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table with UTC timestamps."""
    use_utc(spark)
    return zoned(spark.read.parquet(table_path(root, name)))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table with its declared schema.

    Files already in the folder are read first; files that arrive later are
    picked up by later micro-batches.
    """
    use_utc(spark)
    # The file source treats a plain path as its own base folder, which a
    # single Parquet file cannot be. A glob that matches exactly the table's
    # name (its last letter as a one-character class) lets the source watch
    # ``root`` and pick up the file, or the files of a folder by that name.
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", root.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    return zoned(reader.parquet(f"{path[:-1]}[{path[-1]}]"))
