"""Exact duplicates by content sort: sampled splitters deal normalised texts to
ranges, an external sort brings equal texts together, and neighbours are
compared in full. Splitters are the beginning of a text and its digest, so that
Spark's driver never holds a whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.common import shuffle_partitions, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 16
HEAD = 16  # characters of a text in a splitter

EXACT_GROUPS_SQL = f"""
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS norm FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and nothing else changed; null is empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_groups(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. ``keep`` says whether the smallest or largest id of a group stays.
    Repeated ids each count and share ``kept``. An empty table gives no rows;
    other columns are ignored.

    A text's copies are spread over ``PARTS`` parts by id, so that a group of any
    size is sorted by many tasks. Each part is a run of equal neighbours; what
    the parts found (one short row each) is then added up by digest.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("norm"))
    rows = rows.select("*", F.substring("norm", 1, HEAD).alias("head"), F.sha2("norm", 256).alias("text_sha256"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    ranges = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "head", "text_sha256", "part")
    sorted_run = Window.partitionBy("head", "text_sha256", "part", "norm").orderBy("doc_id")
    run = sorted_run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = stored(ranges.select(
        "doc_id", "part", "text_sha256",
        pick("doc_id").over(run).alias("run_keep"), F.count("*").over(run).alias("run_size"),
        F.row_number().over(sorted_run).alias("place")), "exact-dedup")
    groups = runs.where("place = 1").groupBy("text_sha256").agg(
        pick("run_keep").alias("keep_id"), F.sum("run_size").alias("group_size"))
    return runs.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
