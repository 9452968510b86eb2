"""Scalar helpers over columns: strings, regex captures, math, casts,
epoch milliseconds, arrays and maps. All are built-in expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def before(s: Column, delim: str) -> Column:
    """Text before the first ``delim`` (all of it when absent)."""
    return F.substring_index(s, delim, 1)


def after(s: Column, delim: str) -> Column:
    """Text after the first ``delim`` (empty when absent)."""
    return F.regexp_extract(s, f"(?s)^.*?{re.escape(delim)}(.*)$", 1)


def captures(s: Column, pattern: str, names: list[str]) -> dict[str, Column]:
    """Regex capture groups as named columns ('' when the text does not match)."""
    return {n: F.regexp_extract(s, pattern, i + 1) for i, n in enumerate(names)}


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` as double, null when ``b`` is zero or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def to_int(s: Column, kind: str = "int") -> Column:
    """Text to a number; unreadable text gives null instead of failing."""
    return F.trim(s).try_cast(kind)


def binary_text(b: Column) -> Column:
    return b.cast("string")


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def from_epoch_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def duration_ms(start: Column, end: Column) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def first_n(a: Column, n: int, descending: bool = False) -> Column:
    """The first ``n`` elements after sorting."""
    return F.slice(F.sort_array(a, asc=not descending), 1, n)


def count_matching(a: Column, predicate) -> Column:
    return F.size(F.filter(a, predicate))


def row_to_map(names: list[str]) -> Column:
    """Named columns as a ``map<string, string>``."""
    return F.create_map(*[x for n in names for x in (F.lit(n), F.col(n).cast("string"))])


def map_get(m: Column, key: str) -> Column:
    """Value for ``key`` or null when absent."""
    return F.try_element_at(m, F.lit(key))


def map_put(m: Column, key: str, value: Column) -> Column:
    """Map with ``key`` set to ``value`` (replacing an existing entry)."""
    return F.map_concat(F.map_filter(m, lambda k, v: k != F.lit(key)), F.create_map(F.lit(key), value))
