"""Tokenizing text columns.

Everything here builds Catalyst expressions, so tokenizing stays inside
whole-stage code generation and never round-trips rows through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text, sep: str = " ", drop_empty: bool = True, regex: bool = False) -> Column:
    """Split a string column into an array of tokens.

    ``sep`` is a literal separator unless ``regex`` is true. With
    ``drop_empty`` (the default) empty tokens from leading, doubled or
    trailing separators are removed. Without it the split follows the
    classic JVM ``String.split`` rule: leading and inner empty tokens are
    kept, trailing ones are dropped, an empty string gives one empty token
    and a string made only of separators gives none. A null string gives null.
    """
    text = _col(text)
    pattern = sep if regex else re.escape(sep)
    parts = F.split(text, pattern, -1)
    if drop_empty:
        return F.filter(parts, lambda t: t != F.lit(""))
    stripped = F.regexp_replace(text, f"(?:{pattern})+$", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def words(text) -> Column:
    """Words of a chat line: split on the space character only, empties
    dropped; tabs, punctuation, case and non-BMP characters stay in tokens."""
    return split_tokens(text, " ", drop_empty=True)


def token_count(text) -> Column:
    """Number of non-empty space-separated tokens (0 for null text)."""
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("long")


def field(text, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of a separated string, or null."""
    return F.get(F.split(_col(text), re.escape(sep), -1), index)
