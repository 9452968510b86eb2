"""Line formats parsed with built-in expressions (regex, split, try_cast).

Bad fields become null rather than failing the job; callers decide whether a
line is valid from the parsed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Combined access-log line, anchored at the start; extra trailing fields are
# allowed. Groups: 1 ip, 2 ident, 3 user, 4 time with offset, 5 request,
# 6 status, 7 bytes, 8 referer, 9 agent.
ACCESS_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
)
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
ACCESS_LOG_GROUPS = ("ip", "ident", "user", "time", "request", "status", "bytes", "referer", "agent")


# The same pattern with its trailing ``.*`` widened to any characters, so
# that a replacement rewrites the whole line. The trailing part never
# influences the captured groups.
_WHOLE_LINE_PATTERN = ACCESS_LOG_PATTERN[: -len(".*")] + r"[\s\S]*"
_FIELD_SEP = "\u0001"


def access_log_fields(line: Column | str = "line") -> dict[str, Column]:
    """Raw captured fields of an access-log line, one extraction per group;
    all are '' when the line does not match. For whole tables prefer
    ``with_access_log_fields``, which runs the pattern once per line."""
    line = F.col(line) if isinstance(line, str) else line
    return {name: F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1) for i, name in enumerate(ACCESS_LOG_GROUPS)}


def with_access_log_fields(df: DataFrame, text_col: str = "line", prefix: str = "_f_") -> DataFrame:
    """Add ``_ok`` (the line matches) and one ``<prefix><group>`` column per
    captured group ('' when the line does not match).

    The pattern runs once per line: the line is rewritten to its captured
    groups joined by a control character, and that string is split. These
    two steps are separate columns, so the optimizer keeps them from being
    repeated in every field. A line whose fields themselves contain the
    control character falls back to one extraction per group, so the result
    is always that of the pattern."""
    line = F.col(text_col)
    n = len(ACCESS_LOG_GROUPS)
    template = _FIELD_SEP.join(f"${i + 1}" for i in range(n))
    staged = df.withColumns({
        "_ok": access_log_matches(line),
        "_parts": F.split(F.regexp_replace(line, _WHOLE_LINE_PATTERN, template), _FIELD_SEP, -1),
    })
    fast = F.col("_ok") & (F.size("_parts") == n)
    fields = {
        f"{prefix}{name}": F.when(fast, F.get("_parts", i))
        .when(F.col("_ok"), F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1))
        .otherwise(F.lit(""))
        for i, name in enumerate(ACCESS_LOG_GROUPS)
    }
    return staged.withColumns(fields).drop("_parts")


def access_log_matches(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))


def access_log_time(raw_time: Column) -> Column:
    """Bracketed ``dd/Mon/yyyy:HH:MM:SS +zzzz`` time as a UTC instant."""
    return F.try_to_timestamp(raw_time, F.lit(ACCESS_LOG_TIME_FORMAT))


def byte_count(raw_bytes: Column) -> Column:
    """Served bytes; ``-`` (nothing sent) and unreadable counts give null."""
    return raw_bytes.try_cast("long")


def is_integer_text(s: Column) -> Column:
    """True when the trimmed text is an optionally signed run of digits."""
    return F.coalesce(F.trim(s).rlike(r"^[+-]?\d+\z"), F.lit(False))


def int_or_null(s: Column) -> Column:
    """Trimmed text as int when it is an integer, else null."""
    return F.when(is_integer_text(s), F.trim(s).try_cast("int"))


def utf8_or_null(b: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; null bytes or invalid UTF-8 give null."""
    b = F.col(b) if isinstance(b, str) else b
    return F.when(F.is_valid_utf8(b.cast("string")), b.cast("string"))
