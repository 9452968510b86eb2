"""Streaming jobs over chat lines, ingest bodies and broker records.

Each job reads its table as a stream with a declared schema, runs until it
has caught up (``availableNow``), and returns its result read back from the
batch-keyed sink. Passing the same ``checkpoint`` and ``output`` again
resumes the job: only data that arrived since is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rill.functions.parsing import utf8_or_null
from rill.functions.text import words
from rill.operators import clickstream as cs
from rill.operators import events as ev
from rill.operators.ranking import top_n_per_group
from rill.operators.text import word_count, word_occurrences
from rill.plans.clicks import SESSIONS_SQL
from rill.plans.sqlwin import bucket, window_starts
from rill.plans.text import WORD_COUNT_SQL
from rill.streaming import state
from rill.streaming.sinks import StreamRun, query_each, read_all, read_batches, read_last, run_batches
from rill.tables import read_table, read_table_stream

# Seed counts of the seeded running totals.
SEED_WORDS = {"hello": 1, "world": 1}
# Words removed before counting.
STOP_WORDS = ["the", "a", "of", "and", "to"]
# Words whose removed occurrences are counted.
DROPPED_WORDS = ["a", "b", "c"]
GREP_TERM = "error"


def _lines(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return read_table_stream(spark, root, "text_lines", max_files)


def stream_batch_word_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                            output: str | None = None, max_files: int | None = 1) -> DataFrame:
    """Word counts of every micro-batch on its own (no carry-over):
    ``(batch_id, word, count)``."""
    run = StreamRun(spark, "batch_word_count", checkpoint, output)
    run_batches(_lines(spark, root, max_files).select("line"), run, "append",
                per_batch=lambda b: word_count(b))
    return read_batches(spark, run, "word string, count bigint")


def stream_tumbling_word_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                               output: str | None = None) -> DataFrame:
    """Word counts per one-hour window of event time."""
    run = StreamRun(spark, "tumbling_word_count", checkpoint, output)
    occ = word_occurrences(_lines(spark, root), keep=["sent_ts"])
    agg = occ.groupBy(F.window("sent_ts", "1 hour").alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    result = agg.select(F.col("w.start").alias("window_start"), "word", "count")
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


STREAM_TUMBLING_WORD_COUNT_SQL = f"""
SELECT {bucket('sent_ts', 3600)} AS window_start, word, count(*)::BIGINT AS count
FROM (SELECT sent_ts, unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY 1, 2
"""


def stream_sliding_word_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Word counts over 15-minute windows sliding every 5 minutes."""
    run = StreamRun(spark, "sliding_word_count", checkpoint, output)
    occ = word_occurrences(_lines(spark, root), keep=["sent_ts"])
    agg = occ.groupBy(F.window("sent_ts", "15 minutes", "5 minutes").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    result = agg.select(F.col("w.start").alias("window_start"), "word", "count")
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


STREAM_SLIDING_WORD_COUNT_SQL = f"""
WITH o AS (SELECT sent_ts, unnest(string_split(line, ' ')) AS word FROM text_lines),
w AS (SELECT unnest({window_starts('sent_ts', 900, 300)}) AS window_start, word FROM o WHERE word <> '')
SELECT window_start, word, count(*)::BIGINT AS count FROM w GROUP BY 1, 2
"""


def stream_window_line_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                             output: str | None = None) -> DataFrame:
    """Lines per 15-minute window sliding every 5 minutes."""
    run = StreamRun(spark, "window_line_count", checkpoint, output)
    result = cs.windowed_counts(_lines(spark, root), "sent_ts", "15 minutes", "5 minutes", count_col="lines")
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


STREAM_WINDOW_LINE_COUNT_SQL = f"""
WITH w AS (SELECT unnest({window_starts('sent_ts', 900, 300)}) AS window_start FROM text_lines)
SELECT window_start, count(*)::BIGINT AS lines FROM w GROUP BY 1
"""


def stream_window_concat(spark: SparkSession, root: str, checkpoint: str | None = None,
                         output: str | None = None) -> DataFrame:
    """All tokens of each 15-minute window (sliding every 5 minutes) joined
    with ``-`` in (time, line, position) order, with their number.

    The stream keeps every token once, in its own five minutes; windows are put
    together from three such texts in each micro-batch's complete result."""
    run = StreamRun(spark, "window_concat", checkpoint, output)
    occ = word_occurrences(_lines(spark, root), keep=["sent_ts", "line_id"], position="pos")
    agg = occ.groupBy(F.window("sent_ts", "5 minutes").start.alias("start")).agg(
        F.sort_array(F.collect_list(F.struct("sent_ts", "line_id", "pos", "word"))).alias("_t"))
    texts = agg.select("start", F.size("_t").cast("long").alias("tokens"),
                       F.array_join(F.transform("_t", lambda t: t["word"]), "-").alias("joined"))

    def windows(batch: DataFrame) -> DataFrame:
        three = batch.groupBy(F.window("start", "15 minutes", "5 minutes").alias("w")).agg(
            F.sum("tokens").alias("tokens"), F.sort_array(F.collect_list(F.struct("start", "joined"))).alias("_t"))
        return three.select(F.col("w.start").alias("window_start"), "tokens",
                            F.array_join(F.transform("_t", lambda t: t["joined"]), "-").alias("joined"))

    run_batches(texts, run, "complete", per_batch=windows)
    return read_last(spark, run, "window_start timestamp, tokens bigint, joined string")


STREAM_WINDOW_CONCAT_SQL = f"""
WITH o AS (
  SELECT line_id, sent_ts, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word,
         unnest(range(1, len(list_filter(string_split(line, ' '), lambda x: x <> '')) + 1)) AS pos
  FROM text_lines
), w AS (SELECT unnest({window_starts('sent_ts', 900, 300)}) AS window_start, * FROM o)
SELECT window_start, count(*)::BIGINT AS tokens, string_agg(word, '-' ORDER BY sent_ts, line_id, pos) AS joined
FROM w GROUP BY 1
"""


def stream_hot_terms(spark: SparkSession, root: str, n: int = 3, checkpoint: str | None = None,
                     output: str | None = None) -> DataFrame:
    """The ``n`` most frequent words of each 60-minute window sliding every
    10 minutes; windows are ranked in each micro-batch's complete result."""
    run = StreamRun(spark, "hot_terms", checkpoint, output)
    occ = word_occurrences(_lines(spark, root), keep=["sent_ts"])
    agg = occ.groupBy(F.window("sent_ts", "60 minutes", "10 minutes").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count")).select(F.col("w.start").alias("window_start"), "word", "count")

    def rank(batch: DataFrame) -> DataFrame:
        top = top_n_per_group(batch, ["window_start"], [F.col("count").desc(), F.col("word")], n)
        return top.select("window_start", F.col("rank").cast("int"), "word", "count")

    run_batches(agg, run, "complete", per_batch=rank)
    schema = "window_start timestamp, rank int, word string, count bigint"
    return read_last(spark, run, schema)


STREAM_HOT_TERMS_SQL = f"""
WITH o AS (SELECT sent_ts, unnest(string_split(line, ' ')) AS word FROM text_lines),
w AS (SELECT unnest({window_starts('sent_ts', 3600, 600)}) AS window_start, word FROM o WHERE word <> ''),
c AS (SELECT window_start, word, count(*)::BIGINT AS count FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank FROM c)
SELECT window_start, rank::INT AS rank, word, count FROM r WHERE rank <= 3
"""


def stream_running_word_total(spark: SparkSession, root: str, checkpoint: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Running totals of every word seen so far, emitted in full each batch;
    the state lives in the checkpoint and survives restarts."""
    run = StreamRun(spark, "running_word_total", checkpoint, output)
    result = word_count(_lines(spark, root).select("line"), count_col="total")
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


STREAM_RUNNING_WORD_TOTAL_SQL = WORD_COUNT_SQL.replace("count(*)::BIGINT AS count", "count(*)::BIGINT AS total")


def stream_seeded_word_total(spark: SparkSession, root: str, checkpoint: str | None = None,
                             output: str | None = None) -> DataFrame:
    """Running word totals that start from seed counts."""
    run = StreamRun(spark, "seeded_word_total", checkpoint, output)
    totals = word_count(_lines(spark, root).select("line"), count_col="total")
    seeds = spark.createDataFrame(list(SEED_WORDS.items()), "word string, total long")

    def add_seeds(batch: DataFrame) -> DataFrame:
        return batch.unionByName(seeds).groupBy("word").agg(F.sum("total").cast("long").alias("total"))

    run_batches(totals, run, "complete", per_batch=add_seeds)
    return read_last(spark, run, totals.schema)


STREAM_SEEDED_WORD_TOTAL_SQL = """
SELECT word, sum(total)::BIGINT AS total FROM (
  SELECT word, count(*) AS total FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word
  UNION ALL SELECT 'hello', 1 UNION ALL SELECT 'world', 1
) GROUP BY word
"""


def stream_map_with_state(spark: SparkSession, root: str, checkpoint: str | None = None,
                          output: str | None = None) -> DataFrame:
    """For every word occurrence, the running count of that word up to and
    including it, starting from the seed counts."""
    run = StreamRun(spark, "map_with_state", checkpoint, output)
    occ = word_occurrences(_lines(spark, root), keep=["line_id"], position="position")
    result = state.running_counts(occ, "word", ["line_id", "position"], SEED_WORDS)
    run_batches(result, run, "append")
    return read_all(spark, run, result.schema).select(
        "line_id", F.col("position").cast("int"), "word", "running")


STREAM_MAP_WITH_STATE_SQL = """
WITH o AS (
  SELECT line_id, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word,
         unnest(range(1, len(list_filter(string_split(line, ' '), lambda x: x <> '')) + 1)) AS position
  FROM text_lines
)
SELECT line_id, position::INT AS position, word,
       (CASE word WHEN 'hello' THEN 1 WHEN 'world' THEN 1 ELSE 0 END
        + row_number() OVER (PARTITION BY word ORDER BY line_id, position))::BIGINT AS running
FROM o
"""


def stream_session_updates(spark: SparkSession, root: str, timeout: str = "10 seconds",
                           checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Per word used as a session id: every update (duration, events,
    expired flag) the sessions emitted, with the batch that emitted it.
    The query runs until it has caught up and every session has been idle
    for ``timeout``, so each session ends with its expiry row."""
    run = StreamRun(spark, "session_updates", checkpoint, output)
    occ = word_occurrences(_lines(spark, root), keep=["sent_ts"])
    result = state.session_updates(occ, "word", "sent_ts", timeout)
    run_batches(result, run, "update", until_expired=True)
    return read_batches(spark, run, result.schema)


def stream_word_sessions(spark: SparkSession, root: str, gap: str = "10 minutes", checkpoint: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Event-time sessions per word, split by more than ``gap`` of silence."""
    run = StreamRun(spark, "word_sessions", checkpoint, output)
    occ = word_occurrences(_lines(spark, root), keep=["sent_ts"])
    agg = occ.groupBy(F.col("word").alias("session_id"), F.session_window("sent_ts", gap).alias("s")).agg(
        F.min("sent_ts").alias("session_start"), F.max("sent_ts").alias("_end"), F.count(F.lit(1)).alias("events"))
    result = agg.select("session_id", "session_start",
                        (F.unix_millis("_end") - F.unix_millis("session_start")).alias("duration_ms"), "events")
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


def _sessions_sql(gap_us: int) -> str:
    return """
WITH o AS (SELECT sent_ts, unnest(string_split(line, ' ')) AS word FROM text_lines),
e AS (SELECT word AS session_id, sent_ts FROM o WHERE word <> '')
""" + SESSIONS_SQL.format(key="session_id", ts="sent_ts", gap_us=gap_us, src="e") + """
SELECT session_id, min(sent_ts) AS session_start,
       ((epoch_us(max(sent_ts)) - epoch_us(min(sent_ts))) // 1000)::BIGINT AS duration_ms, count(*)::BIGINT AS events
FROM s GROUP BY session_id, sid
"""


STREAM_WORD_SESSIONS_SQL = _sessions_sql(600 * 10**6)


def stream_blocklist_filter(spark: SparkSession, root: str, checkpoint: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Chat lines minus those whose sender is the exact name of a member
    flagged as blocked; everything else, null senders included, passes."""
    run = StreamRun(spark, "blocklist_filter", checkpoint, output)
    blocked = (read_table(spark, root, "members").where(F.col("blocked"))
               .select(F.col("name").alias("sender")).distinct())
    passing = _lines(spark, root).join(blocked, "sender", "left_anti").select("line_id", "sender", "line")
    run_batches(passing, run, "append")
    return read_all(spark, run, passing.schema)


STREAM_BLOCKLIST_FILTER_SQL = """
SELECT line_id, sender, line FROM text_lines t
WHERE sender IS NULL OR NOT EXISTS (SELECT 1 FROM members m WHERE m.blocked AND m.name = t.sender)
"""


def stream_stopword_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Word counts after removing the stop words (exact match)."""
    run = StreamRun(spark, "stopword_count", checkpoint, output)
    occ = word_occurrences(_lines(spark, root).select("line"))
    result = occ.where(~F.col("word").isin(STOP_WORDS)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


STREAM_STOPWORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> '' AND word NOT IN ('the', 'a', 'of', 'and', 'to') GROUP BY word
"""


def stream_dropped_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Per hour holding lines, how many listed word occurrences the filter
    removed, and the running total over the hours so far."""
    run = StreamRun(spark, "dropped_count", checkpoint, output)
    listed = F.array(*[F.lit(w) for w in DROPPED_WORDS])
    lines = _lines(spark, root).withColumn(
        "_dropped", F.size(F.filter(words("line"), lambda t: F.array_contains(listed, t))).cast("long"))
    result = (lines.groupBy(F.window("sent_ts", "1 hour").alias("w")).agg(F.sum("_dropped").alias("dropped"))
              .select(F.col("w.start").alias("hour"), "dropped"))
    run_batches(result, run, "complete")
    hourly = read_last(spark, run, result.schema)
    # One row per hour with data: the running sum runs over a small table.
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select("hour", "dropped", F.sum("dropped").over(running).cast("long").alias("running_dropped"))


STREAM_DROPPED_COUNT_SQL = f"""
WITH l AS (
  SELECT {bucket('sent_ts', 3600)} AS hour,
         len(list_filter(string_split(line, ' '), lambda x: x IN ('a', 'b', 'c'))) AS d
  FROM text_lines
), h AS (SELECT hour, sum(d)::BIGINT AS dropped FROM l GROUP BY hour)
SELECT hour, dropped, (sum(dropped) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
       AS running_dropped
FROM h
"""


def stream_union_grep(spark: SparkSession, root: str, term: str = GREP_TERM, checkpoint: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Chat lines and ingest bodies read as two streams and unioned: how
    many contain ``term``, out of how many."""
    run = StreamRun(spark, "union_grep", checkpoint, output)
    chat = _lines(spark, root).select(F.col("line").alias("text"))
    bodies = read_table_stream(spark, root, "ingest_events").select(F.col("body").alias("text"))
    both = chat.unionByName(bodies)
    result = both.agg(F.count_if(F.col("text").contains(F.lit(term))).alias("matching"),
                      F.count(F.lit(1)).alias("total"))
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


STREAM_UNION_GREP_SQL = """
SELECT count(*) FILTER (WHERE contains(t, 'error'))::BIGINT AS matching, count(*)::BIGINT AS total
FROM (SELECT line AS t FROM text_lines UNION ALL SELECT body FROM ingest_events)
"""


def _topic_stream(spark: SparkSession, root: str, topic: str) -> DataFrame:
    records = read_table_stream(spark, root, "topic_records").where(F.col("topic") == topic)
    return ev.one_per_offset(records)


def kafka_word_count(spark: SparkSession, root: str, checkpoint: str | None = None,
                     output: str | None = None) -> DataFrame:
    """Word counts over the chat topic, each (partition, offset) counted
    once however often it was delivered; offsets and counts are kept in the
    checkpoint, so a restart resumes after the last committed batch."""
    run = StreamRun(spark, "topic_word_count", checkpoint, output)
    text = _topic_stream(spark, root, "lines").select(utf8_or_null("value").alias("line")).where("line IS NOT NULL")
    result = word_count(text)
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


KAFKA_WORD_COUNT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic = 'lines'),
t AS (SELECT try(decode(value)) AS line FROM r)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM t WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def stream_click_parse(spark: SparkSession, root: str, checkpoint: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Views per URL per hour (record time) from the clicks topic read as a
    stream: each offset once, values decoded and parsed, bad lines skipped."""
    run = StreamRun(spark, "topic_click_counts", checkpoint, output)
    text = _topic_stream(spark, root, "clicks").select("ts", utf8_or_null("value").alias("line"))
    views = cs.parse_views(text.where("line IS NOT NULL"), keep=("ts",)).where("valid")
    result = cs.windowed_counts(views, "ts", "1 hour", by=["url"])
    run_batches(result, run, "complete")
    return read_last(spark, run, result.schema)


STREAM_CLICK_PARSE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic = 'clicks'),
t AS (SELECT ts, string_split(try(decode(value)), chr(9)) AS f FROM r WHERE try(decode(value)) IS NOT NULL),
v AS (
  SELECT ts, f[1] AS url FROM t
  WHERE len(f) = 4 AND f[1] <> ''
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS INT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
)
SELECT {bucket('ts', 3600)} AS window_start, url, count(*)::BIGINT AS views FROM v GROUP BY 1, 2
"""


DEPARTMENT_REPORT = r"""
SELECT batch_no, field[4] AS department, count(*) AS lines, count(DISTINCT field[0]) AS students,
       avg(CASE WHEN trim(field[3]) RLIKE r'^[0-9]{1,3}\z' THEN try_cast(trim(field[3]) AS INT) END) AS mean_age
FROM (SELECT batch_no, split(line, ',', -1) AS field FROM roster_batch)
WHERE size(field) = 5 AND get(field, 0) RLIKE r'^[0-9]+\z'
GROUP BY batch_no, field[4]
"""


def department_reports(lines: DataFrame, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Lines, students and mean age per department for every batch of a stream of
    roster lines, by one SQL report that runs on each batch as it arrives."""
    spark = lines.sparkSession
    run = StreamRun(spark, "department_reports", checkpoint, output)
    run_batches(lines.select("batch_no", "line"), run, per_batch=query_each("roster_batch", DEPARTMENT_REPORT))
    return read_all(spark, run, "batch_no int, department string, lines bigint, students bigint, mean_age double")
