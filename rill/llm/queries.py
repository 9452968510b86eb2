"""The corpus jobs over a folder of tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import (divergence, exact_dedup, fingerprints, language, language_model, near_dedup, packing, phrases,
                      secret_scan, subwords)
from rill.llm import toxicity as toxic_text
from rill.llm.common import read_documents


def held_out(parts: int) -> Column:
    """A fixed part of the documents, kept apart from training: those whose id's checksum leaves 2."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version, and tell how alike they are."""
    return fingerprints.compare_versions(read_documents(spark, root))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxic_text.toxicity(read_documents(spark, root), read_documents(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read_documents(spark, root)
    test = F.coalesce(held_out(4), F.lit(False))
    found = language.identify(docs.withColumn("held_out", test), ~F.col("held_out"))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from training."""
    return language_model.score_texts(read_documents(spark, root), held_out(7))


def segmented_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document as subword ids, with a tenth of the merges left out at random."""
    return subwords.segment(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z; the newest (largest id) stays."""
    return exact_dedup.exact_groups(read_documents(spark, root), keep="largest")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_groups(read_documents(spark, root), width=3, percent=85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents, tokenised, into training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(read_documents(spark, root), tokenizer))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of two to four words in each language."""
    return phrases.collocations(read_documents(spark, root))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has secrets. A source's texts in one language are taken as one repository of that owner."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    repository = F.concat_ws("/", "source", "lang")
    return secret_scan.secret_report(secret_scan.find_secrets(docs.withColumn("repository", repository), "repository", "source"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return divergence.source_divergence(read_documents(spark, root))
