"""Pack tokenised documents into sequences of fixed length. Gaps are filled by
exact complements (one, two or three pieces whose lengths add up to the gap)
and by the best fit where there is none."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.common import slices, stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUNS = "length long, from_rank long, copies long, per_sequence long, first_sequence long, first_offset long"
CACHED_WORDS = 1_000_000
ENDS = frozenset(".,;:!?")

# Byte-level tokenizers write each byte as one character: printable ones of Latin-1
# as themselves, the others as the characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))


def merge_form(word: str) -> str | None:
    """How a word reaches the merges of a byte-level tokenizer, if it consists of
    Latin letters that no normalisation changes."""
    if not word.isalpha():
        return None
    if word.isascii():
        return word
    if max(word) < "\u0250" and word == word.lower() and is_normalized("NFC", word):
        return word.encode().decode("latin-1").translate(_BYTE_LETTERS)
    return None


def plain_forms(words: Iterable[str]) -> dict[str, tuple[str, str]]:
    """Each word as a lower-case stem and the punctuation mark behind it, if any."""
    forms = {}
    for word in words:
        stem, mark = (word[:-1], word[-1]) if word[-1:] in ENDS and word[-2:-1].isalpha() else (word, "")
        forms[word] = (stem.lower() if stem.isascii() else stem, mark)
    return forms


@cache
def word_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Texts to token ids (packed, 32 bits each) by the tokenizer in ``path``.

    It must treat runs between white space independently, ignore the case of A to Z
    and split letters from the punctuation behind them: then a rare word is encoded
    once for all its forms. Words of Latin letters must reach its merges byte by byte.
    Ids are remembered for all tasks that a Python worker runs.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}

    def learn(words: Iterable[str]) -> None:
        others = []
        for word in words:
            if form := merge_form(word):
                known[word] = array("I", [token.id for token in tokenizer.model.tokenize(form)]).tobytes()
            else:
                others.append(word)
        for word, code in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = array("I", code.ids).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > CACHED_WORDS:
            known.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        forms = plain_forms(set().union(*split).difference(known))
        learn({part for form in forms.values() for part in form}.difference(known))
        for word, (stem, mark) in forms.items():
            known[word] = known[stem] + known[mark]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokens of each document (null: empty) and one end id, cut at ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32); the checksum is over the
    ids as little-endian 32-bit numbers. The tokenizer file is sent to the tasks.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import SparkFiles

        encode = word_encoder(SparkFiles.get(name))
        end = array("I", [end_id]).tobytes()
        for frame in slices(batches):
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encode([text or "" for text in frame["text"]])):
                ids += end
                size = len(ids) // 4
                rows += [(doc_id, i, s, min(capacity, size - s), zlib.crc32(ids[4 * s:4 * (s + capacity)]))
                         for i, s in enumerate(range(0, size, capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fill sequences given how many pieces there are of each length.

    Returns (how many sequences, lengths in each). Longest pieces come first.
    A gap is closed by the longest available exact complement of one, two or
    three pieces; failing that, by the longest pieces that fit. Each step uses up
    a length, so that the plan's size depends on the capacity, not on the data.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def complement(gap: int) -> list[int] | None:
        if gap and left[gap]:
            return [gap]
        here = np.flatnonzero(left[:gap])
        pairs = here[left[gap - here] > (gap - here == here)]
        if len(pairs):
            return [int(pairs[-1]), gap - int(pairs[-1])]
        for a in here[::-1]:
            left[a] -= 1
            rest = gap - a
            small = here[here < rest]
            small = small[(left[small] > 0) & (left[rest - small] > (rest - small == small))]
            left[a] += 1
            if len(small):
                return [int(a), int(small[-1]), int(rest - small[-1])]
        return None

    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                if exact := complement(gap):
                    chosen += exact
                    for x in exact:
                        left[x] -= 1
                    break
                fits = np.flatnonzero(left[:gap])
                if not len(fits):
                    break
                best = int(fits[-1])
                n = int(min(left[best], gap // best))
                chosen += [best] * n
                left[best] -= n
                gap -= n * best
            lengths, uses = np.unique(chosen, return_counts=True)
            more = int((left[lengths] // uses).min())
            left[lengths] -= more * uses
            plan.append((more + 1, chosen))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which has doc_id, piece and length.

    Pieces of one length are interchangeable, so only the number of pieces of
    each length is planned centrally, at most ``capacity`` numbers. Each piece
    then looks up its place by its rank among the pieces of its length; ranks
    come from sorted parts of a length, so that a frequent length is shared out.
    Sequences have no gaps. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "packing")
    parts = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for times, chosen in plan_sequences(counts, capacity):
        offset = 0
        lengths, first = np.unique(chosen, return_index=True)
        for length in (chosen[i] for i in sorted(first)):
            n = chosen.count(length)
            runs.append((length, used.get(length, 0), times * n, n, sequence, offset))
            used[length] = used.get(length, 0) + times * n
            offset += n * length
        sequence += times
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("rank", rank).join(firsts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("from_rank")
    places = F.broadcast(spark.createDataFrame([tuple(map(int, r)) for r in runs], RUNS).withColumnRenamed("length", "run_length"))
    return ranked.join(places, (F.col("length") == F.col("run_length")) & (nth >= 0) & (nth < F.col("copies"))).select(
        *[c for c in pieces.columns if c != "part"],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))
