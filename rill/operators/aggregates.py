"""Grouped aggregation patterns: two-level aggregates, vector sums,
cogroups, concatenation, skew-salted grouping and set operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def two_level(df: DataFrame, key: str, inner: str, value: str, inner_agg=F.max, outer_agg=F.sum,
              inner_col: str = "_inner", out: str = "total", count_col: str | None = None) -> DataFrame:
    """Aggregate per (key, inner) first, then per key over those results
    (for example, the sum over days of each day's maximum). The caller names
    the inner grouping, so the result does not depend on data layout."""
    first = df.groupBy(key, inner).agg(inner_agg(value).alias(inner_col))
    aggs = [outer_agg(inner_col).alias(out)]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return first.groupBy(key).agg(*aggs)


def vector_sums(df: DataFrame, key: str, vec: str, dims: int, dim_col: str = "dim", total_col: str = "total",
                count_col: str = "points") -> DataFrame:
    """Element-wise sums of fixed-length vectors per key, one row per
    (key, dim). One pass with one sum per dimension, then unpivoted."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col),
                              *[F.sum(F.col(vec)[i]).alias(f"_d{i}") for i in range(dims)])
    rows = F.array(*[F.struct(F.lit(i).alias(dim_col), F.col(f"_d{i}").alias(total_col)) for i in range(dims)])
    return agg.select(key, F.inline(rows), count_col)


def cogroup(sides: dict[str, tuple[DataFrame, str, Column]], key_col: str = "key", distinct: bool = False) -> DataFrame:
    """Group several keyed tables side by side: one row per key present in
    any input, with one sorted array per side (empty where the side has no
    rows). ``sides`` maps an output column to ``(table, key column, value)``.

    Each side is aggregated on its own (partially, before its shuffle) and
    the per-key results are combined by one more grouping."""
    parts = []
    names = list(sides)
    for name, (df, key, value) in sides.items():
        collected = F.collect_set(value) if distinct else F.collect_list(value)
        agg = df.groupBy(F.col(key).alias(key_col)).agg(F.sort_array(collected).alias(name))
        parts.append(agg.select(key_col, *[F.col(name) if n == name else F.lit(None).alias(n) for n in names]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    combined = union.groupBy(key_col).agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return combined.select(key_col, *[F.coalesce(F.col(n), F.array().cast(combined.schema[n].dataType)).alias(n)
                                      for n in names])


def membership(sets: dict[str, tuple[DataFrame, str]], key_col: str = "key") -> DataFrame:
    """One row per value in any of the sets, with a boolean per set saying
    whether the value is in it. The rows with every flag true are the
    intersection; all rows are the distinct union."""
    names = list(sets)
    parts = []
    for name, (df, col) in sets.items():
        parts.append(df.select(F.col(col).alias(key_col), *[F.lit(n == name).alias(n) for n in names]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(key_col).agg(*[F.max(n).alias(n) for n in names])


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def salted_group_sum(df: DataFrame, key: str, value: str, salts: int = 16, out: str = "total") -> DataFrame:
    """Sum per key where a few keys hold most rows: rows are spread over
    ``salts`` sub-groups first, then the sub-totals are combined."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts)))
    partial = salted.groupBy(key, "_salt").agg(F.sum(value).alias("_part"))
    return partial.groupBy(key).agg(F.sum("_part").alias(out))


def ordered_concat(df: DataFrame, key, value: str, order, sep: str = "-", out: str = "joined") -> DataFrame:
    """Concatenate a group's values in a given order (a string accumulator
    made deterministic): sort structs of (order..., value) and join."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    agg = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*order, F.col(value).alias("_v")))).alias("_s"))
    return agg.select(*keys, F.array_join(F.transform("_s", lambda s: s["_v"]), sep).alias(out))
