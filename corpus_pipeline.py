"""Prepare a corpus for training: drop toxic texts, texts in no known language,
exact and near copies, then pack what is left into sequences. Each stage is written
to shared storage before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import exact_dedup, language, near_dedup, packing, toxicity
from rill.llm.common import read_documents, stored


def first_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Of each group of rows, the one with the smallest id; rows without an id come last.

    ``groups`` names rows by ``row_key``, as ids can be missing or repeated.
    """
    members = groups.select(F.col("doc_id").alias("row_key"), F.col(group).alias("group")).join(docs.select("row_key", "doc_id"), "row_key")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return docs.join(first.select("first.row_key"), "row_key", "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity chain, learned from the labels, does not reject."""
    return toxicity.without_toxic(docs, read_documents(spark, root, "labels"))


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised, learned from their own labels; each row gets a key of its own."""
    return language.in_known_language(docs, F.lit(True)).withColumn("row_key", F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return first_of_each(docs, exact_dedup.exact_groups(docs, id_col="row_key"), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    rows = docs.select(F.col("row_key").alias("doc_id"), "text")
    return first_of_each(docs, near_dedup.near_groups(rows, width=5, percent=80), "component_id").drop("row_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the remaining documents with their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
