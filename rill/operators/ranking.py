"""Ordering, top-N per group and global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rill.session import scratch_path


def top_n_per_group(df: DataFrame, group_cols, order_cols, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group by a total order.

    ``order_cols`` must break all ties so the result is deterministic. The
    ``row_number() <= n`` filter is planned as a group limit that runs
    before and after the shuffle, so a hot group ships at most ``n`` rows
    per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_n_lists(df: DataFrame, group_cols, order_cols, n: int, value_cols) -> DataFrame:
    """``(group, value) -> (group, [n values])`` in order, one row per group.

    The group limit runs first; the surviving rows are gathered into arrays
    sorted by rank, so no array ever holds more than ``n`` elements.
    """
    ranked = top_n_per_group(df, group_cols, order_cols, n, "_rank")
    gathered = ranked.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("_rank", *value_cols))).alias("_items"))
    def field_of(name):
        return lambda s: s[name]

    return gathered.select(*group_cols, *[F.transform("_items", field_of(c)).alias(c) for c in value_cols])


def with_global_position(spark: SparkSession, df: DataFrame, order_cols, name: str = "position") -> DataFrame:
    """Number rows 1..N by a total order, without moving them to one task.

    The rows are range-partitioned and sorted, tagged with their partition
    and in-partition index, and written once to the checkpoint folder. A
    table with one row per partition then gives each partition its offset;
    it is broadcast, since its size is bounded by the partition count.
    """
    tagged = (df.orderBy(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    path = scratch_path(spark, "positions")
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    per_part = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = stored.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    out = out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    return out.drop("_pid", "_mid", "_offset", "_first")


def sort_rows(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Global sort (range-partitioned shuffle, then per-partition sort)."""
    return df.orderBy(*cols)


def top_k(df: DataFrame, order_cols, k: int) -> DataFrame:
    """The ``k`` first rows by a total order (``takeOrdered``): each task
    keeps its own top ``k`` and only those are merged."""
    return df.orderBy(*order_cols).limit(k)


def sort_secondary(df: DataFrame, first: str, second: str, first_type: str | None = None,
                   second_type: str | None = None, descending: bool = False) -> DataFrame:
    """Order by a composite key, each part compared as its declared type
    (for example the second field as int, then the first as string)."""
    a = F.col(first).cast(first_type) if first_type else F.col(first)
    b = F.col(second).cast(second_type) if second_type else F.col(second)
    return df.orderBy(a.desc() if descending else a, b.desc() if descending else b)


def partition_and_sort(df: DataFrame, n: int, partition_expr: Column, *sort_cols) -> DataFrame:
    """Send each row to partition ``partition_expr`` (0..n-1, for example
    parity or a hash) and sort every partition - one shuffle, with the sort
    done as part of it."""
    return df.repartitionById(n, F.pmod(partition_expr, F.lit(n)).cast("int")).sortWithinPartitions(*sort_cols)


def first_rows(df: DataFrame, n: int, position: str) -> DataFrame:
    """The first ``n`` rows by a position column (``take``/``first`` made
    deterministic)."""
    return df.orderBy(position).limit(n)
