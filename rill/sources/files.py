"""File sources and sinks.

Thin, explicit wrappers over ``spark.read`` / ``df.write`` that fix the
options the jobs rely on (declared schemas, save modes, one folder per
output). Writers never delete anything they did not create: the default
save mode refuses to overwrite an existing folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str, line_col: str = "value") -> DataFrame:
    """One row per line of the text files under ``path``."""
    df = spark.read.text(path)
    return df if line_col == "value" else df.withColumnRenamed("value", line_col)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", text_col: str = "value",
                    trim: bool = True, strict: bool = False) -> DataFrame:
    """Split each line on ``sep`` and bind the fields, by position, to a
    declared schema. Fields are trimmed and cast with ``try_cast`` so a bad
    field becomes null; with ``strict`` a bad field fails the job."""
    parts = F.split(F.col(text_col), re.escape(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if trim:
            raw = F.trim(raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        elif strict:
            cols.append(raw.cast(f.dataType).alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             header: bool = False, infer_schema: bool = False) -> DataFrame:
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON Lines; fields missing from a record are null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_json_strings(df: DataFrame, text_col: str, schema: T.StructType | str, out_col: str = "record") -> DataFrame:
    """JSON strings to nested rows, parsed on executors."""
    return df.withColumn(out_col, F.from_json(F.col(text_col), schema))


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Parquet files; with ``merge_schema`` the union of all file schemas.
    ``key=value`` folders become partition columns either way."""
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def sql_on_file(spark: SparkSession, fmt: str, path: str, select: str = "*") -> DataFrame:
    """SQL directly over a path, with no registered table."""
    quoted = path.replace("`", "``")
    return spark.sql(f"SELECT {select} FROM {fmt}.`{quoted}`")


def file_inventory(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``(path, name, length, modified)`` for every file below ``root``.

    File contents are never read: only metadata columns are selected, and
    the listing itself runs on the cluster for large trees.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(root)
    return df.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        "length",
        F.col("modificationTime").alias("modified"),
    )


def write_text(df: DataFrame, path: str, cols=None, sep: str = ",", mode: str = "errorifexists") -> None:
    """One text line per row (``saveAsTextFile``): the columns joined by
    ``sep``, a null field written as an empty one so fields keep their
    positions; one file per partition."""
    cols = cols or df.columns
    if len(cols) > 1:
        line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    else:
        line = F.col(cols[0]).cast("string")
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Lossless dump of any rows (nested types included) as Parquet."""
    df.write.mode(mode).parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None,
                  sort_within=None) -> None:
    writer = df
    if sort_within:
        writer = writer.sortWithinPartitions(*sort_within)
    w = writer.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)


def convert_format(spark: SparkSession, source_fmt: str, source_path: str, columns, target_fmt: str,
                   target_path: str, mode: str = "errorifexists") -> None:
    """Read one format, keep some columns, write another format."""
    spark.read.format(source_fmt).load(source_path).select(*columns).write.mode(mode).format(target_fmt).save(target_path)


def write_bucketed(df: DataFrame, table: str, buckets: int, bucket_cols, sort_cols=None, partition_by=None,
                   mode: str = "errorifexists", path: str | None = None) -> None:
    """Catalog table bucketed (and optionally sorted) by key, so later joins
    and aggregations on the key skip their shuffle. With ``path`` the files
    live there (an external table) instead of in the warehouse."""
    w = df.write.mode(mode).bucketBy(buckets, *bucket_cols)
    if path:
        w = w.option("path", path)
    if sort_cols:
        w = w.sortBy(*sort_cols)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)


def write_accepted(rows: DataFrame, accepted: Column, path: str, counts: dict[str, Column]) -> dict[str, int]:
    """Write the accepted rows to ``path`` and return ``counts``, aggregates over all
    rows that Spark observes while it writes.

    Take ``rows`` from a session of their own (``spark.newSession()``): models trained
    in a session that has observed a query can no longer be sent to the workers.
    """
    seen = Observation()
    rows.observe(seen, *(count.alias(name) for name, count in counts.items())).where(accepted).write.parquet(path)
    return seen.get


def publish_bucketed(df: DataFrame, name: str, path: str, *keys: str) -> DataFrame:
    """Store ``df`` at ``path``, bucketed and sorted by ``keys``, as what the view ``name``
    shows from now on. Joins and aggregates on the keys then need no shuffle of it."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    write_bucketed(df, table, int(spark.conf.get("spark.sql.shuffle.partitions")), keys, keys, path=path)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(name)
