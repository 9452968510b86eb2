"""User-defined functions, aggregates and table functions.

Built-in expressions are the default everywhere; these are the extension
points for SQL users, each with a built-in twin that the tests compare it to.
SQL-bodied functions run inside the JVM like built-ins; the pandas and
Python variants exchange Arrow batches with Python workers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_str_len(spark: SparkSession, name: str = "str_len") -> str:
    """SQL function ``name(s) -> int``: length in Unicode code points (a
    character outside the BMP counts once); null gives null. Declared in SQL,
    so it is inlined into generated code."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")
    return name


@F.pandas_udf(T.IntegerType())
def code_point_length(s: pd.Series) -> pd.Series:
    """Arrow-batched twin of ``str_len`` for callers that need a Python UDF."""
    return s.str.len().astype("Int32")


def register_code_point_length(spark: SparkSession, name: str = "str_len_arrow") -> str:
    spark.udf.register(name, code_point_length)
    return name


def register_add_constant(spark: SparkSession, name: str = "add_five", constant: int = 5) -> str:
    """SQL function with an optional second argument:
    ``name(a) = a + c`` and ``name(a, b) = a + b + c``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a BIGINT, b BIGINT DEFAULT 0) "
        f"RETURNS BIGINT RETURN a + b + {int(constant)}")
    return name


@F.pandas_udf(T.DoubleType())
def pandas_mean(v: pd.Series) -> float:
    """Grouped-aggregate pandas UDF computing a mean (nulls skipped, empty
    gives null). It has no partial step, so each group's values reach one
    Python worker; prefer ``F.avg`` or ``typed_aggregate`` for large groups."""
    v = v.dropna()
    return float(v.mean()) if len(v) else None


def register_pandas_mean(spark: SparkSession, name: str = "pandas_mean") -> str:
    """Register the pandas mean for SQL (``SELECT k, pandas_mean(x) ... GROUP BY k``)."""
    spark.udf.register(name, pandas_mean)
    return name


def typed_aggregate(df, key: str, zero, reduce_rows, merge, finish, buffer_schema: str, out_schema: str):
    """An aggregator over whole records with ``zero``, ``reduce``,
    ``merge`` and ``finish`` steps, run in two phases like Spark's own
    aggregates: every partition folds its rows into one buffer per key
    (``mapInPandas``), the buffers are shuffled by key, and each key's
    buffers are merged and finished (``applyInPandas``). Only buffers cross
    the shuffle, so a hot key costs one buffer per partition.

    ``zero() -> buf``; ``reduce_rows(buf, pandas frame of the key's rows) ->
    buf``; ``merge(buf, buf) -> buf``; ``finish(key, buf) -> dict`` matching
    ``out_schema``. Buffers are dicts matching ``buffer_schema`` (which must
    include ``key``)."""

    def partial(batches):
        bufs = {}
        for pdf in batches:
            for k, rows in pdf.groupby(key, dropna=False, sort=False):
                bufs[k] = reduce_rows(bufs.get(k, zero()), rows)
        if bufs:
            yield pd.DataFrame([{**b, key: k} for k, b in bufs.items()])

    def final(k, pdf):
        buf = zero()
        for rec in pdf.drop(columns=[key]).to_dict("records"):
            buf = merge(buf, rec)
        return pd.DataFrame([finish(k[0], buf)])

    buffers = df.mapInPandas(partial, buffer_schema)
    return buffers.groupBy(key).applyInPandas(final, out_schema)


def split_words_udtf(name: str = "split_words"):
    """Python table function ``split_words(text, regex) -> rows(word)``,
    usable in SQL with LATERAL. Empty tokens are dropped."""
    import re as _re

    from pyspark.sql.functions import udtf

    @udtf(returnType=T.StructType([T.StructField("word", T.StringType())]))
    class SplitWords:
        def eval(self, text, pattern):
            if text is None:
                return
            for w in _re.split(pattern, text):
                if w:
                    yield (w,)

    return SplitWords


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    spark.udtf.register(name, split_words_udtf(name))
    return name


def word_pairs(text_col, pair_sep: str = "-", word_sep: str = ","):
    """``"a,b-c,d"`` -> rows ``(a, b)`` and ``(c, d)``: the first two
    ``pair_sep`` parts, each split on ``word_sep`` into two words (extra parts
    ignored, missing parts null). Use with ``select(inline(...))``."""
    import re as _re

    col = F.col(text_col) if isinstance(text_col, str) else text_col
    parts = F.slice(F.split(col, _re.escape(pair_sep), -1), 1, 2)
    return F.inline(F.transform(parts, lambda p: F.struct(
        F.get(F.split(p, _re.escape(word_sep), -1), 0).alias("word1"),
        F.get(F.split(p, _re.escape(word_sep), -1), 1).alias("word2"))))


TURNS = "channel string, day date, turn int, sender string, start_us long, end_us long, lines long, text string"


@F.udtf(returnType=TURNS)
class SpeakerTurns:
    """Table function over chat lines (channel, day, sender, sent_us, line) that come
    ordered within their channel and day: one row for each unbroken series of lines
    of one sender. Only the lines of the current turn are held."""

    def __init__(self):
        self.turn, self.lines = 0, []

    def eval(self, row):
        if self.lines and row["sender"] != self.sender:
            yield self._finished()
            self.lines = []
        if not self.lines:
            self.turn += 1
            self.sender, self.start = row["sender"], row["sent_us"]
            self.place = row["channel"], row["day"]
        self.end = row["sent_us"]
        self.lines.append(row["line"])

    def terminate(self):
        if self.lines:
            yield self._finished()

    def _finished(self):
        return (*self.place, self.turn, self.sender, self.start, self.end, len(self.lines), "\n".join(self.lines))


def register_speaker_turns(spark: SparkSession, name: str = "speaker_turns") -> str:
    """SQL: ``SELECT * FROM speaker_turns(TABLE(chat) PARTITION BY (channel, day) ORDER BY (sent_us, line_id))``."""
    spark.udtf.register(name, SpeakerTurns)
    return name
