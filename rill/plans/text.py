"""Chat-text jobs over ``text_lines``: word counts, top words per channel,
term filters, export and write/read reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.extensions import register_speaker_turns, register_str_len
from rill.operators.ranking import top_n_per_group, with_global_position
from rill.operators.text import lines_containing, total_tokens, word_count as count_words
from rill.session import scratch_path
from rill.sources.files import read_text, write_text
from rill.tables import read_table


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated word over all chat lines."""
    return count_words(read_table(spark, root, "text_lines").select("line"))


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""


def word_count_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Word counts numbered by ascending count then word, written as
    ``(word,count)`` text lines in that order."""
    counts = count_words(read_table(spark, root, "text_lines").select("line"))
    ranked = with_global_position(spark, counts, [F.col("count"), F.col("word")])
    out_path = out_path or scratch_path(spark, "word_count_export")
    lines = ranked.orderBy("position").select(
        F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))
    lines.write.text(out_path)
    return ranked.select("position", "word", "count")


WORD_COUNT_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY count, word)::BIGINT AS position, word, count
FROM (""" + WORD_COUNT_SQL + """)
"""


def token_reconcile(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the chat lines as text, read them back and compare the
    non-empty token totals computed both ways."""
    lines = read_table(spark, root, "text_lines").select("line")
    out_path = out_path or scratch_path(spark, "token_reconcile")
    write_text(lines, out_path)
    expected = total_tokens(lines).select(F.col("tokens").alias("expected"), F.lit(0).cast("long").alias("actual"))
    actual = total_tokens(read_text(spark, out_path), "value").select(
        F.lit(0).cast("long").alias("expected"), F.col("tokens").alias("actual"))
    both = expected.unionByName(actual).agg(F.sum("expected").alias("expected"), F.sum("actual").alias("actual"))
    return both.select(F.col("expected").cast("long"), F.col("actual").cast("long"),
                       (F.col("expected") == F.col("actual")).alias("matches"))


TOKEN_RECONCILE_SQL = """
WITH t AS (
  SELECT coalesce(sum(len(list_filter(string_split(line, ' '), lambda x: x <> ''))), 0)::BIGINT AS n FROM text_lines
)
SELECT n AS expected, n AS actual, true AS matches FROM t
"""


def top_words_per_channel(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of every channel (count descending,
    then word by code point)."""
    counts = count_words(read_table(spark, root, "text_lines").select("channel", "line"), by=["channel"])
    top = top_n_per_group(counts, ["channel"], [F.col("count").desc(), F.col("word")], n)
    return top.select("channel", F.col("rank").cast("int"), "word", "count")


TOP_WORDS_PER_CHANNEL_SQL = """
SELECT channel, rank::INT AS rank, word, count FROM (
  SELECT channel, word, count,
         row_number() OVER (PARTITION BY channel ORDER BY count DESC, word) AS rank
  FROM (SELECT channel, word, count(*)::BIGINT AS count
        FROM (SELECT channel, unnest(string_split(line, ' ')) AS word FROM text_lines)
        WHERE word <> '' GROUP BY channel, word)
) WHERE rank <= 3
"""


def term_line_filter(spark: SparkSession, root: str, term: str = "error") -> DataFrame:
    """Chat lines containing ``term`` (exact code points, case-sensitive)."""
    return lines_containing(read_table(spark, root, "text_lines").select("line_id", "sent_ts", "line"), term)


TERM_LINE_FILTER_SQL = """
SELECT line_id, sent_ts, line FROM text_lines WHERE contains(line, 'error')
"""


def line_char_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Line and sender lengths in code points through a registered SQL function."""
    fn = register_str_len(spark)
    lines = read_table(spark, root, "text_lines")
    return lines.select(
        "line_id",
        F.call_function(fn, F.col("line")).alias("length"),
        F.call_function(fn, F.col("sender")).alias("sender_length"))


LINE_CHAR_LENGTHS_SQL = """
SELECT line_id, length(line)::INT AS length, length(sender)::INT AS sender_length FROM text_lines
"""


def chat_speaker_turns(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's chat of a UTC day as a transcript of speaker turns, split by a
    table function in SQL."""
    turns = register_speaker_turns(spark)
    chat = read_table(spark, root, "text_lines").select(
        "channel", F.to_date("sent_ts").alias("day"), "sender", F.unix_micros("sent_ts").alias("sent_us"), "line_id", "line")
    return spark.sql(f"""
        SELECT channel, day, turn, sender, timestamp_micros(start_us) AS start_ts, timestamp_micros(end_us) AS end_ts, lines, text
        FROM {turns}(TABLE(SELECT * FROM {{chat}}) PARTITION BY (channel, day) ORDER BY (sent_us, line_id))""", chat=chat)


CHAT_SPEAKER_TURNS_SQL = """
WITH c AS (SELECT *, sent_ts::DATE AS day FROM text_lines),
t AS (SELECT *, row_number() OVER w AS n, coalesce(sender IS DISTINCT FROM lag(sender) OVER w OR row_number() OVER w = 1, true) AS starts
      FROM c WINDOW w AS (PARTITION BY channel, day ORDER BY sent_ts, line_id)),
g AS (SELECT *, (sum(starts::INT) OVER (PARTITION BY channel, day ORDER BY n))::INT AS turn FROM t)
SELECT channel, day, turn, any_value(sender) AS sender, min(sent_ts) AS start_ts, max(sent_ts) AS end_ts, count(*) AS lines,
       string_agg(line, chr(10) ORDER BY n) AS text
FROM g GROUP BY channel, day, turn
"""
