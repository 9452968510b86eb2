"""Keyed counters carried in ``name:count;name:count`` strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counter_entries(df: DataFrame, text_col: str = "body", entry_sep: str = ";", kv_sep: str = ":") -> DataFrame:
    """``(name, count)`` for every well-formed entry: exactly two parts and
    a trimmed count of digits. Names are trimmed and upper-cased."""
    entries = df.select(F.explode(F.split(F.col(text_col), entry_sep, -1)).alias("_e"))
    parts = F.split(F.col("_e"), kv_sep, -1)
    count_text = F.trim(F.get(parts, 1))
    return (entries
            .where((F.size(parts) == 2) & count_text.rlike(r"^\d+\z"))
            .select(F.upper(F.trim(F.get(parts, 0))).alias("name"), count_text.try_cast("long").alias("count"))
            .where(F.col("count").isNotNull()))


def keyed_totals(spark: SparkSession, entries: DataFrame, seeds=()) -> DataFrame:
    """Sum counts by name; every seed name appears, starting at zero."""
    seeded = entries
    if seeds:
        seed_df = spark.createDataFrame([(s, 0) for s in seeds], "name string, count long")
        seeded = entries.unionByName(seed_df)
    return seeded.groupBy("name").agg(F.sum("count").cast("long").alias("total"))
