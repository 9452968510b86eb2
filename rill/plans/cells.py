"""Cell-store jobs over the ``cell_mutations`` log: replay, latest values,
versions, filters, deletes, row assembly, layout and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.parsing import is_integer_text
from rill.operators import cells
from rill.session import scratch_path
from rill.tables import read_table

# Versions kept per cell when replaying the log.
MAX_VERSIONS = 3
# Split keys of the student table's row-key ranges (nine keys, ten ranges).
STUDENT_SPLIT_KEYS = ["950000001", "950000002", "950000004", "950000008", "950000016",
                      "950000032", "950000064", "950000128", "950000256"]
STUDENT_QUALIFIERS = ["name", "sex", "age", "department"]


def _mutations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_mutations")


def kept_versions(spark: SparkSession, root: str) -> DataFrame:
    return cells.apply_mutations(_mutations(spark, root), MAX_VERSIONS)


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells.latest(cells.surviving_versions(_mutations(spark, root)))


_BASE_SQL = """
WITH puts AS (
  SELECT table_name, row_key, family, qualifier, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, ts
                                 ORDER BY mutation_id DESC) AS rn
    FROM cell_mutations WHERE op = 'put') WHERE rn = 1
), surv AS (
  SELECT p.* FROM puts p
  WHERE NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.op = 'delete_cell' AND d.table_name = p.table_name
                    AND d.row_key = p.row_key AND d.family IS NOT DISTINCT FROM p.family AND d.qualifier IS NOT DISTINCT FROM p.qualifier AND d.ts = p.ts)
    AND NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.op = 'delete_column' AND d.table_name = p.table_name
                    AND d.row_key = p.row_key AND d.family IS NOT DISTINCT FROM p.family AND d.qualifier IS NOT DISTINCT FROM p.qualifier AND p.ts <= d.ts)
    AND NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.op = 'delete_row' AND d.table_name = p.table_name
                    AND d.row_key = p.row_key AND p.ts <= d.ts)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS version
  FROM surv
), kept AS (
  SELECT table_name, row_key, family, qualifier, ts, value, version FROM ranked WHERE version <= 3
), latest AS (
  SELECT table_name, row_key, family, qualifier, ts, value FROM ranked WHERE version = 1
)
"""


def cells_apply_mutations(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Replay the log into the versioned table (newest three versions per
    cell), written sorted by row key. Returns the written table."""
    out_path = out_path or scratch_path(spark, "cells")
    (kept_versions(spark, root)
     .orderBy("table_name", "row_key", "family", "qualifier", F.col("ts").desc())
     .write.parquet(out_path))
    return spark.read.parquet(out_path)


CELLS_APPLY_MUTATIONS_SQL = _BASE_SQL + "SELECT table_name, row_key, family, qualifier, ts, value FROM kept"


def cells_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest surviving version of every cell."""
    return latest_cells(spark, root)


CELLS_LATEST_SQL = _BASE_SQL + "SELECT * FROM latest"


def _student_info_latest(spark: SparkSession, root: str) -> DataFrame:
    return cells.get_column(latest_cells(spark, root).where(F.col("table_name") == "student"), "info")


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One record per student row from its latest info cells."""
    return cells.to_rows(_student_info_latest(spark, root), STUDENT_QUALIFIERS)


CELLS_TO_ROWS_SQL = _BASE_SQL + """
SELECT row_key,
       max(value) FILTER (WHERE qualifier = 'name') AS name,
       max(value) FILTER (WHERE qualifier = 'sex') AS sex,
       max(value) FILTER (WHERE qualifier = 'age') AS age,
       max(value) FILTER (WHERE qualifier = 'department') AS department
FROM latest WHERE table_name = 'student' AND family = 'info'
GROUP BY row_key
"""


def cells_column_mean(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Mean of the latest integer student ages, also written as one text line
    ``rows_used,mean_age``."""
    ages = cells.get_column(_student_info_latest(spark, root), "info", "age")
    used = ages.where(is_integer_text(F.col("value"))).select(F.trim("value").cast("double").alias("age"))
    result = used.agg(F.count(F.lit(1)).alias("rows_used"), F.avg("age").cast("double").alias("mean_age"))
    out_path = out_path or scratch_path(spark, "student_age_mean")
    # Computed once: the one-row result is stored, then exported from there.
    result.write.parquet(f"{out_path}/table")
    stored = spark.read.parquet(f"{out_path}/table")
    stored.select(F.concat_ws(",", "rows_used", F.coalesce(F.col("mean_age").cast("string"), F.lit("")))
                  .alias("value")).write.text(f"{out_path}/text")
    return stored


CELLS_COLUMN_MEAN_SQL = _BASE_SQL + """
SELECT count(*)::BIGINT AS rows_used, avg(trim(value)::DOUBLE) AS mean_age
FROM latest WHERE table_name = 'student' AND family = 'info' AND qualifier = 'age'
  AND regexp_full_match(trim(value), '[+-]?[0-9]+')
"""

# Row keys looked up by the multi-get job.
GET_ROW_KEYS = ["950000000", "950000001", "950000002", "no-such-row"]


def cells_get_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest cells of a list of row keys, in any table."""
    return cells.get_rows(latest_cells(spark, root), GET_ROW_KEYS)


CELLS_GET_ROWS_SQL = _BASE_SQL + """
SELECT * FROM latest WHERE row_key IN ('950000000', '950000001', '950000002', 'no-such-row')
"""


def cells_scan_range(spark: SparkSession, root: str, start: str = "950000100", stop: str = "950000200") -> DataFrame:
    """Latest student cells with ``start <= row_key < stop``."""
    student = latest_cells(spark, root).where(F.col("table_name") == "student")
    return cells.scan_range(student, start, stop).select("row_key", "family", "qualifier", "ts", "value")


CELLS_SCAN_RANGE_SQL = _BASE_SQL + """
SELECT row_key, family, qualifier, ts, value FROM latest
WHERE table_name = 'student' AND row_key >= '950000100' AND row_key < '950000200'
"""


def cells_versions(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Up to the ``n`` newest versions of every student info cell."""
    kept = kept_versions(spark, root).where((F.col("table_name") == "student") & (F.col("family") == "info"))
    return cells.newest_versions(kept, n, "version").select(
        "row_key", "qualifier", F.col("version").cast("int"), "ts", "value")


CELLS_VERSIONS_SQL = _BASE_SQL + """
SELECT row_key, qualifier, version::INT AS version, ts, value FROM kept
WHERE table_name = 'student' AND family = 'info' AND version <= 2
"""


def cells_filter_value(spark: SparkSession, root: str, substring: str = "cs") -> DataFrame:
    """Latest cells whose value contains ``substring``, ignoring case."""
    return cells.filter_value_contains(latest_cells(spark, root), substring)


CELLS_FILTER_VALUE_SQL = _BASE_SQL + "SELECT * FROM latest WHERE contains(lower(value), 'cs')"


def _department_filter(spark: SparkSession, root: str, exclude: bool) -> DataFrame:
    student = latest_cells(spark, root).where(F.col("table_name") == "student")
    out = cells.filter_column_value(student, "info", "department", F.col("value") == "CS",
                                    filter_if_missing=False, exclude_tested=exclude)
    return out.select("row_key", "family", "qualifier", "ts", "value")


def cells_filter_column_value(spark: SparkSession, root: str) -> DataFrame:
    """All latest cells of student rows whose latest info:department is
    'CS', and of rows without that cell."""
    return _department_filter(spark, root, exclude=False)


def cells_filter_column_exclude(spark: SparkSession, root: str) -> DataFrame:
    """As ``cells_filter_column_value`` without the tested cell."""
    return _department_filter(spark, root, exclude=True)


_FAILING_DEPT = """
SELECT row_key FROM latest WHERE table_name = 'student' AND family = 'info' AND qualifier = 'department'
  AND (value IS NULL OR value <> 'CS')
"""
CELLS_FILTER_COLUMN_VALUE_SQL = _BASE_SQL + f"""
SELECT row_key, family, qualifier, ts, value FROM latest
WHERE table_name = 'student' AND row_key NOT IN ({_FAILING_DEPT})
"""
CELLS_FILTER_COLUMN_EXCLUDE_SQL = CELLS_FILTER_COLUMN_VALUE_SQL + \
    " AND NOT (family IS NOT DISTINCT FROM 'info' AND qualifier IS NOT DISTINCT FROM 'department')"


def cells_filter_prefixes(spark: SparkSession, root: str, row_prefix: str = "9500001",
                          qualifier_prefix: str = "a") -> DataFrame:
    """Latest cells whose row key and qualifier start with the given prefixes."""
    return cells.filter_prefixes(latest_cells(spark, root), row_prefix, qualifier_prefix)


CELLS_FILTER_PREFIXES_SQL = _BASE_SQL + """
SELECT * FROM latest WHERE starts_with(row_key, '9500001') AND starts_with(qualifier, 'a')
"""


def cells_filter_timestamps(spark: SparkSession, root: str, first_mutations: int = 1000) -> DataFrame:
    """Newest version per cell among versions whose ts is one of the put
    timestamps in the first ``first_mutations`` mutations of the log."""
    m = _mutations(spark, root)
    first = m.orderBy("mutation_id").limit(first_mutations)
    stamps = first.where(F.col("op") == "put").select("ts").distinct()
    # At most ``first_mutations`` values: a bounded broadcast.
    chosen = kept_versions(spark, root).join(F.broadcast(stamps), "ts", "left_semi")
    return cells.latest(chosen).select(*cells.CELL_COLUMNS)


CELLS_FILTER_TIMESTAMPS_SQL = _BASE_SQL + """
, stamps AS (
  SELECT DISTINCT ts FROM cell_mutations
  WHERE op = 'put' AND mutation_id IN (SELECT mutation_id FROM cell_mutations ORDER BY mutation_id LIMIT 1000)
)
SELECT table_name, row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS rn
  FROM kept WHERE ts IN (SELECT ts FROM stamps)
) WHERE rn = 1
"""

# Row keys removed by the row-delete job.
DELETE_ROW_KEYS = ["950000000", "950000005"]


def cells_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """The versioned table without the listed rows (in every table)."""
    return cells.delete_rows(kept_versions(spark, root), DELETE_ROW_KEYS)


CELLS_DELETE_ROWS_SQL = _BASE_SQL + """
SELECT table_name, row_key, family, qualifier, ts, value FROM kept WHERE row_key NOT IN ('950000000', '950000005')
"""


def cells_delete_newest_age(spark: SparkSession, root: str) -> DataFrame:
    """Delete only the newest version of each student's info:age cell and
    read the version that becomes newest."""
    kept = kept_versions(spark, root)
    targets = kept.where((F.col("table_name") == "student") & (F.col("family") == "info")
                         & (F.col("qualifier") == "age"))
    remaining = cells.delete_columns(targets, targets, newest_only=True)
    return cells.latest(remaining).select("row_key", "ts", "value")


CELLS_DELETE_NEWEST_AGE_SQL = _BASE_SQL + """
SELECT row_key, ts, value FROM kept
WHERE table_name = 'student' AND family = 'info' AND qualifier = 'age' AND version = 2
"""


def cells_range_layout(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Range id of every current student row under the split keys; the
    latest cells are written in one folder per range, sorted by row key."""
    student = latest_cells(spark, root).where(F.col("table_name") == "student")
    laid = student.withColumn("range_id", cells.range_id(F.col("row_key"), STUDENT_SPLIT_KEYS))
    out_path = out_path or scratch_path(spark, "student_ranges")
    (laid.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier")
     .write.partitionBy("range_id").parquet(out_path))
    return laid.select("row_key", "range_id").distinct()


CELLS_RANGE_LAYOUT_SQL = _BASE_SQL + """
SELECT DISTINCT row_key, ((row_key >= '950000001')::INT + (row_key >= '950000002')::INT
  + (row_key >= '950000004')::INT + (row_key >= '950000008')::INT + (row_key >= '950000016')::INT
  + (row_key >= '950000032')::INT + (row_key >= '950000064')::INT + (row_key >= '950000128')::INT
  + (row_key >= '950000256')::INT)::INT AS range_id
FROM latest WHERE table_name = 'student'
"""


def cells_import(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Roster lines to student cells (one per field), identical lines once;
    header and malformed lines are skipped. The cells are written as the
    student table."""
    lines = read_table(spark, root, "roster_lines").select("line").distinct()
    imported = cells.import_lines(lines, STUDENT_QUALIFIERS).select("row_key", "qualifier", "value").distinct()
    out_path = out_path or scratch_path(spark, "student_import")
    imported.select(F.lit("student").alias("table_name"), "row_key", F.lit("info").alias("family"),
                    "qualifier", "value").write.parquet(out_path)
    return spark.read.parquet(out_path).select("row_key", "qualifier", "value")


CELLS_IMPORT_SQL = """
WITH l AS (SELECT DISTINCT string_split(line, ',') AS p FROM roster_lines),
ok AS (SELECT p FROM l WHERE len(p) = 5 AND regexp_full_match(p[1], '[0-9]+'))
SELECT DISTINCT row_key, qualifier, value FROM (
  SELECT p[1] AS row_key, 'name' AS qualifier, p[2] AS value FROM ok
  UNION ALL SELECT p[1], 'sex', p[3] FROM ok
  UNION ALL SELECT p[1], 'age', p[4] FROM ok
  UNION ALL SELECT p[1], 'department', p[5] FROM ok)
"""


def cells_copy(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Copy the fruit table's info:name and info:color versions into a new
    table ``fruit_copy`` with their timestamps."""
    kept = kept_versions(spark, root)
    chosen = kept.where((F.col("table_name") == "fruit") & (F.col("family") == "info")
                        & F.col("qualifier").isin("name", "color"))
    out_path = out_path or scratch_path(spark, "fruit_copy")
    chosen.withColumn("table_name", F.lit("fruit_copy")).write.parquet(out_path)
    return spark.read.parquet(out_path)


CELLS_COPY_SQL = _BASE_SQL + """
SELECT 'fruit_copy' AS table_name, row_key, family, qualifier, ts, value FROM kept
WHERE table_name = 'fruit' AND family = 'info' AND qualifier IN ('name', 'color')
"""


def cells_column_family_cap(spark: SparkSession, root: str) -> DataFrame:
    """Replay the log when each column family declares how many versions it keeps:
    1000 for ``info``, one for every other family."""
    kept = cells.newest_by_family(cells.surviving_versions(_mutations(spark, root)), {"info": 1000}, default=1)
    return kept.select(*cells.COORDS, F.col("version").cast("int"), "ts", "value")


CELLS_COLUMN_FAMILY_CAP_SQL = _BASE_SQL + """
SELECT table_name, row_key, family, qualifier, version::INT AS version, ts, value FROM ranked
WHERE version <= CASE WHEN family = 'info' THEN 1000 ELSE 1 END
"""
