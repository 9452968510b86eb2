"""Word counts and line filters over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.text import token_count, words


def word_occurrences(lines: DataFrame, text_col: str = "line", keep=(), position: str | None = None) -> DataFrame:
    """One row per word occurrence, with optional 1-based position of the
    word among the line's kept tokens and any columns listed in ``keep``."""
    if position:
        return lines.select(*keep, F.posexplode(words(text_col)).alias("_pos", "word")).select(
            *keep, (F.col("_pos") + 1).cast("int").alias(position), "word")
    return lines.select(*keep, F.explode(words(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "line", by=(), count_col: str = "count") -> DataFrame:
    """``(by..., word) -> count``. Counting is a partial aggregate on every
    task before the shuffle, so a very frequent word costs one row per task."""
    occ = word_occurrences(lines, text_col, keep=by)
    return occ.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(count_col))


def total_tokens(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row: the number of non-empty tokens over all lines."""
    return lines.agg(F.coalesce(F.sum(token_count(text_col)), F.lit(0)).cast("long").alias("tokens"))


def lines_containing(lines: DataFrame, term: str, text_col: str = "line") -> DataFrame:
    """Rows whose text contains ``term`` as an exact, case-sensitive substring."""
    return lines.where(F.col(text_col).contains(F.lit(term)))
