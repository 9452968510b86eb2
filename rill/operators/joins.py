"""Keyed joins. SQL semantics by default (a null key matches nothing);
``null_safe`` makes null keys match each other, as pair-collection joins do."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cond(left: DataFrame, right: DataFrame, keys, null_safe: bool):
    parts = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    return reduce(lambda a, b: a & b, parts)


def join(left: DataFrame, right: DataFrame, keys, how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Join on equally named key columns; duplicate keys multiply. The key
    columns appear once in the result (taken from the left, or from the
    right where only the right side matched)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not null_safe or how in ("left_anti", "left_semi"):
        if not null_safe:
            return left.join(right, keys, how)
        return left.join(right, _cond(left, right, keys, True), how)
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    out = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if how in ("right", "full", "outer") else left[k] for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*out, *rest)


def inner(left: DataFrame, right: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    return join(left, right, keys, "inner", null_safe)


def left_outer(left: DataFrame, right: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """Every left row, with the right columns null where nothing matched."""
    return join(left, right, keys, "left", null_safe)


def anti(left: DataFrame, right: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """Left rows with no match on the right."""
    return join(left, right, keys, "left_anti", null_safe)


def semi(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left rows with at least one match (membership test), each once."""
    return left.join(right.select(*([keys] if isinstance(keys, str) else keys)), keys, "left_semi")
