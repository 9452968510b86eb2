"""Access-log jobs over ``access_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.parsing import ACCESS_LOG_PATTERN
from rill.operators import logs
from rill.session import scratch_path
from rill.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log").select("line_id", "line")


def log_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per (client ip, user, request); unparsed lines
    and ``-`` users are pooled under the null key."""
    return logs.log_stats(_lines(spark, root))


_P = ACCESS_LOG_PATTERN.replace("'", "''")

LOG_STATS_SQL = f"""
WITH p AS (
  SELECT line, regexp_matches(line, '{_P}') AS ok,
         regexp_extract(line, '{_P}', 1) AS ip, regexp_extract(line, '{_P}', 3) AS usr,
         regexp_extract(line, '{_P}', 5) AS req, regexp_extract(line, '{_P}', 7) AS b
  FROM access_log
)
SELECT CASE WHEN ok AND usr <> '-' THEN ip END AS ip,
       CASE WHEN ok AND usr <> '-' THEN usr END AS "user",
       CASE WHEN ok AND usr <> '-' THEN req END AS request,
       count(*)::BIGINT AS requests,
       sum(CASE WHEN ok THEN coalesce(try_cast(b AS BIGINT), 0) ELSE 0 END)::BIGINT AS bytes
FROM p GROUP BY 1, 2, 3
"""


def log_parse_typed(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Typed request rows written as a table; lines that do not parse go,
    with their line_id, to a quarantine folder. One pass writes both: the
    output is partitioned by the ``parsed`` flag, so ``parsed=true`` holds
    the typed table and ``parsed=false`` the quarantined lines. Returns the
    typed table."""
    out_path = out_path or scratch_path(spark, "access_log_parsed")
    parsed = logs.parse_access_log(_lines(spark, root), keep_unparsed=True)
    parsed.write.partitionBy("parsed").parquet(out_path)
    typed = spark.read.schema(parsed.schema).parquet(out_path).where("parsed")
    return typed.select("line_id", "ip", "user", "event_ts", "method", "path", "status", "bytes", "referer", "agent")


def quarantined_log_lines(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The quarantine written by ``log_parse_typed``: line_id and raw line."""
    return spark.read.parquet(f"{parsed_path}/parsed=false").select("line_id", "line")


LOG_PARSE_TYPED_SQL = f"""
WITH p AS (
  SELECT line_id, regexp_extract(line, '{_P}', ['ip','ident','usr','t','req','status','b','ref','agent']) AS m
  FROM access_log WHERE regexp_matches(line, '{_P}')
)
SELECT line_id, m.ip AS ip, CASE WHEN m.usr <> '-' THEN m.usr END AS "user",
       (strptime(m.t, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC') AS event_ts,
       string_split(m.req, ' ')[1] AS method,
       string_split(m.req, ' ')[2] AS path,
       m.status::INT AS status, try_cast(m.b AS BIGINT) AS bytes,
       CASE WHEN m.ref <> '-' THEN m.ref END AS referer, m.agent AS agent
FROM p
"""


def log_status_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly report per status class: requests, bytes and distinct ips."""
    return logs.status_by_hour(logs.parse_access_log(_lines(spark, root)))


LOG_STATUS_BY_HOUR_SQL = f"""
WITH p AS (
  SELECT regexp_extract(line, '{_P}', ['ip','ident','usr','t','req','status','b','ref','agent']) AS m
  FROM access_log WHERE regexp_matches(line, '{_P}')
)
SELECT date_trunc('hour', strptime(m.t, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC') AS hour,
       substr(m.status, 1, 1) || 'xx' AS status_class,
       count(*)::BIGINT AS requests,
       coalesce(sum(try_cast(m.b AS BIGINT)), 0)::BIGINT AS bytes,
       count(DISTINCT m.ip)::BIGINT AS distinct_ips
FROM p GROUP BY 1, 2
"""


def requests_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per client ip over parsed lines. Every task first sums
    its own lines, so a client with a large share of all traffic costs one row per task."""
    return logs.parse_access_log(_lines(spark, root)).groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


REQUESTS_PER_CLIENT_SQL = f"""
SELECT regexp_extract(line, '{_P}', 1) AS ip, count(*)::BIGINT AS requests,
       coalesce(sum(try_cast(regexp_extract(line, '{_P}', 7) AS BIGINT)), 0)::BIGINT AS bytes
FROM access_log WHERE regexp_matches(line, '{_P}') GROUP BY 1
"""


def log_client_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each client's busiest 60 seconds, as a basis for rate limits."""
    requests = logs.parse_access_log(_lines(spark, root)).where("event_ts IS NOT NULL")
    return logs.busiest_spans(requests, "ip", "event_ts")


LOG_CLIENT_PEAKS_SQL = f"""
WITH r AS ({LOG_PARSE_TYPED_SQL}),
c AS (
  SELECT ip, event_ts, count(*) OVER (PARTITION BY ip ORDER BY event_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n
  FROM r WHERE event_ts IS NOT NULL)
SELECT ip, count(*) AS requests, max(n) AS peak, arg_min(event_ts, (-n, event_ts)) AS peak_start FROM c GROUP BY ip
"""
