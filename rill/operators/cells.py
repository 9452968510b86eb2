"""Versioned wide-column tables as set-at-a-time DataFrame operations.

A cell table has one row per cell version::

    table_name, row_key, family, qualifier, ts (long), value (string)

Puts and deletes are resolved by one aggregate per version; reads pick versions
with grouped maxima or row-number limits. Both work by cell, so a row with many
cells is shared out among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.operators.ranking import top_n_per_group

COORDS = ["table_name", "row_key", "family", "qualifier"]
ROW = ["table_name", "row_key"]
CELL_COLUMNS = COORDS + ["ts", "value"]
SHARES = 16  # tasks that a row's versions are dealt to when they meet its newest delete


def surviving_versions(mutations: DataFrame) -> DataFrame:
    """Replay a mutation log: the versions that no delete covers, whatever the
    order of the log.

    Among puts at the same coordinates and ts, the one written last wins.
    ``delete_cell`` removes its exact version, ``delete_column`` the versions at
    or before its ts at its coordinates, ``delete_row`` those in every column of
    the row. A null family or qualifier is a coordinate like any other. Puts and
    deletes meet in one aggregate by cell. The newest delete of each row is copied
    once for each share of the row's versions, so no task gets a hot row whole.
    """
    op = F.col("op")
    versions = mutations.where(op != "delete_row").groupBy(*COORDS, "ts").agg(
        F.max_by(F.when(op == "put", F.struct("value")), F.when(op == "put", F.col("mutation_id"))).alias("_put"),
        F.max(op == "delete_cell").alias("_gone"), F.max(op == "delete_column").alias("_column"))
    cut = F.max(F.when(F.col("_column"), F.col("ts"))).over(Window.partitionBy(*COORDS))
    left = versions.withColumn("_cut", cut).where(
        F.col("_put").isNotNull() & ~F.col("_gone") & (F.col("_cut").isNull() | (F.col("ts") > F.col("_cut"))))
    rows = mutations.where(op == "delete_row").groupBy(*ROW).agg(F.max("ts").alias("_row")).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    left = left.withColumn("_share", F.pmod(F.hash("family", "qualifier", "ts"), F.lit(SHARES)))
    return (left.join(rows, [*ROW, "_share"], "left").where(F.col("_row").isNull() | (F.col("ts") > F.col("_row")))
            .select(*COORDS, "ts", F.col("_put.value").alias("value")))


def newest_versions(cells: DataFrame, n: int, version_col: str | None = None) -> DataFrame:
    """Keep the ``n`` newest versions of each cell, optionally numbered
    1 (newest) to ``n``."""
    ranked = top_n_per_group(cells, COORDS, [F.col("ts").desc()], n, "_version")
    if version_col:
        return ranked.withColumnRenamed("_version", version_col)
    return ranked.drop("_version")


def apply_mutations(mutations: DataFrame, max_versions: int = 3) -> DataFrame:
    """Replay a mutation log into the versioned cell table, keeping at most
    ``max_versions`` versions per cell."""
    return newest_versions(surviving_versions(mutations), max_versions)


def latest(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (a null value stays a value)."""
    return (cells.groupBy(*COORDS).agg(F.max(F.struct("ts", "value")).alias("_l"))
            .select(*COORDS, "_l.ts", "_l.value"))


def put_cells(cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Add versions; a new cell at existing coordinates and ts replaces the old one."""
    return cells.join(new_cells.select(*COORDS, "ts"), COORDS + ["ts"], "left_anti").unionByName(
        new_cells.select(*CELL_COLUMNS))


def get_rows(cells: DataFrame, row_keys: DataFrame | list, key_col: str = "row_key") -> DataFrame:
    """Cells of the listed row keys (a list literal, or a table of keys
    joined with a semi join)."""
    if isinstance(row_keys, list):
        return cells.where(F.col("row_key").isin(row_keys))
    return cells.join(row_keys.select(F.col(key_col).alias("row_key")).distinct(), "row_key", "left_semi")


def get_column(cells: DataFrame, family: str, qualifier: str | None = None) -> DataFrame:
    cond = F.col("family") == family
    if qualifier is not None:
        cond = cond & (F.col("qualifier") == qualifier)
    return cells.where(cond)


def scan_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Rows with ``start <= row_key < stop`` (binary string order)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return cells.where(cond)


def delete_rows(cells: DataFrame, row_keys: list) -> DataFrame:
    return cells.where(~F.col("row_key").isin(row_keys))


def delete_columns(cells: DataFrame, targets: DataFrame, newest_only: bool = False) -> DataFrame:
    """Delete every version of the target cells, or only the newest one."""
    targets = targets.select(*COORDS).distinct()
    if not newest_only:
        return cells.join(targets, COORDS, "left_anti")
    newest = cells.join(targets, COORDS, "left_semi").groupBy(*COORDS).agg(F.max("ts").alias("ts"))
    return cells.join(newest, COORDS + ["ts"], "left_anti")


def filter_row(cells: DataFrame, op: str, operand: str) -> DataFrame:
    """Row-key comparison: ``op`` is one of = != < <= > >= or ``contains``."""
    k = F.col("row_key")
    cond = {"=": k == operand, "!=": k != operand, "<": k < operand, "<=": k <= operand,
            ">": k > operand, ">=": k >= operand, "contains": k.contains(operand)}[op]
    return cells.where(cond)


def filter_value_contains(cells: DataFrame, substring: str) -> DataFrame:
    """Cells whose value contains ``substring``, ignoring case."""
    return cells.where(F.lower(F.col("value")).contains(substring.lower()))


def filter_prefixes(cells: DataFrame, row_prefix: str | None = None, qualifier_prefix: str | None = None) -> DataFrame:
    cond = F.lit(True)
    if row_prefix is not None:
        cond = cond & F.col("row_key").startswith(row_prefix)
    if qualifier_prefix is not None:
        cond = cond & F.col("qualifier").startswith(qualifier_prefix)
    return cells.where(cond)


def filter_timestamps(cells: DataFrame, timestamps: DataFrame | list, ts_col: str = "ts") -> DataFrame:
    """Versions whose ts is in the given set."""
    if isinstance(timestamps, list):
        return cells.where(F.col("ts").isin(timestamps))
    return cells.join(timestamps.select(F.col(ts_col).alias("ts")).distinct(), "ts", "left_semi")


def filter_column_value(cells: DataFrame, family: str, qualifier: str, test: Column,
                        filter_if_missing: bool = False, exclude_tested: bool = False) -> DataFrame:
    """Whole rows whose cell ``family:qualifier`` passes ``test`` (a
    predicate on ``value``). Rows without that cell pass unless
    ``filter_if_missing``. With ``exclude_tested`` the tested cell is left
    out of the output."""
    tested = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if filter_if_missing:
        passing = tested.where(F.coalesce(test, F.lit(False))).select(*ROW).distinct()
        out = cells.join(passing, ROW, "left_semi")
    else:
        failing = tested.where(~F.coalesce(test, F.lit(False))).select(*ROW).distinct()
        out = cells.join(failing, ROW, "left_anti")
    if exclude_tested:
        out = out.where(~(F.col("family").eqNullSafe(family) & F.col("qualifier").eqNullSafe(qualifier)))
    return out


def to_rows(cells: DataFrame, qualifiers: list[str], key_col: str = "row_key") -> DataFrame:
    """One record per row key with a column per listed qualifier (latest
    cells in, null where the row lacks the qualifier)."""
    return cells.groupBy("row_key").agg(*[
        F.max(F.when(F.col("qualifier") == q, F.struct("ts", "value"))).getField("value").alias(q)
        for q in qualifiers]).withColumnRenamed("row_key", key_col)


def range_id(row_key: Column, split_keys: list[str]) -> Column:
    """Number of split keys ``<=`` the row key: 0 .. len(split_keys)."""
    keys = sorted(split_keys)
    return sum((F.when(row_key >= k, 1).otherwise(0) for k in keys), F.lit(0)).cast("int")


def import_lines(lines: DataFrame, qualifiers: list[str], sep: str = ",", family: str = "info",
                 text_col: str = "line") -> DataFrame:
    """Delimited lines to cells: field 0 is the row key (digits only) and
    the next fields map to ``qualifiers``; lines with another field count
    are skipped. Values are kept as written."""
    parts = F.split(F.col(text_col), sep, -1)
    ok = (F.size(parts) == len(qualifiers) + 1) & F.get(parts, 0).rlike(r"^\d+\z")
    stacked = lines.where(ok).select(
        F.get(parts, 0).alias("row_key"),
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qualifiers]).alias("qualifier"),
                               F.slice(parts, 2, len(qualifiers)).alias("value"))).alias("_c"))
    return stacked.select("row_key", F.lit(family).alias("family"), "_c.qualifier", "_c.value")


def newest_by_family(cells: DataFrame, limits: dict[str, int], default: int, version_col: str = "version") -> DataFrame:
    """Keep as many newest versions of each cell as its family allows: ``limits``
    by family, ``default`` for all others and the null family. Versions are
    numbered from 1, the newest."""
    limit = F.lit(default)
    for family, n in limits.items():
        limit = F.when(F.col("family") == family, n).otherwise(limit)
    return newest_versions(cells, max(default, *limits.values()), version_col).where(F.col(version_col) <= limit)
