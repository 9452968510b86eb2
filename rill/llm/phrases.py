"""Collocations: phrases whose words occur together far more often than their parts.

Prefix polynomials give every run of words a fingerprint. Spark adds up the
fingerprints, each with a pointer to one place where it occurs, and only
frequent phrases are read back from the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.common import BASE, INVERSE, from_bytes, mix, powers, slices, stored, to_bytes

PLACES = "fingerprint long, witness long, n long, row long, start int, size int"
PLACES_HELD = 3_000_000  # per task, before equal ones are merged
FILTER_BITS = 26
SLOTS = "part int, slots binary, counts binary"
PARTS = 256
SLOTS_HELD = 8_000_000  # per task
BREAKS = b".,;:!?\n\x0b\x0c\r"

# A to Z in lower case, every break as a line feed, a tab as a space.
_FOLD = bytes(10 if c in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_SYMBOLS = np.random.default_rng(41).integers(1, 2**63, (2, 256), dtype=np.uint64)


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp fingerprints of the runs ``symbols[start:end]``, from one prefix polynomial for all."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(BASE, len(symbols))[:len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(symbols) + 1)[starts] + (ends - starts).astype(np.uint64))


def phrase_places(frame: pd.DataFrame, words: int, common: np.ndarray | None, likely: np.ndarray | None = None,
                  tables: np.ndarray = _SYMBOLS) -> pd.DataFrame:
    """Every occurrence of a phrase of ``words`` words, with a fingerprint for each of the two ``tables``.

    Of longer phrases, only those whose first and last ``words - 1`` words are in
    the filter ``common``, and they themselves in ``likely`` if that is given: all
    others are rarer than the threshold. With single words come rows of size 0,
    which count the words of each text.
    """
    texts = [t.encode().translate(_FOLD) for t in frame["text"]]
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    gap = (data == 32) | (data == 10)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(data == 10, dtype=np.int32)[starts]
    first = np.cumsum([1] + [len(t) + 1 for t in texts])
    owner = np.searchsorted(first, starts, "right") - 1
    seed, row = frame["seed"].to_numpy().view(np.uint64), frame["row"].to_numpy()

    at = np.arange(max(0, len(piece) - words + 1))
    at = at[piece[at] == piece[at + words - 1]]
    hashes = []
    for symbols in tables:
        word = run_hashes(symbols[data], starts, ends)
        if words > 1 and not hashes:
            short = np.arange(max(0, len(word) - words + 2))
            part = in_filter(common, mix(run_hashes(word, short, short + words - 1) ^ seed[owner[short]]))
            at = at[part[at] & part[at + 1]]
        found = mix(run_hashes(word, at, at + words) ^ seed[owner[at]])
        if likely is not None and not hashes:
            kept = in_filter(likely, found)
            at, found = at[kept], found[kept]
        hashes.append(found.view(np.int64))
    found = pd.DataFrame({
        "fingerprint": hashes[0], "witness": hashes[-1], "n": 1, "row": row[owner[at]],
        "start": (starts[at] - first[owner[at]]).astype(np.int32), "size": (ends[at + words - 1] - starts[at]).astype(np.int32)})
    if words > 1:
        return found
    totals = pd.DataFrame({"fingerprint": seed.view(np.int64), "witness": 0, "n": np.bincount(owner, minlength=len(row)),
                           "row": row, "start": np.int32(0), "size": np.int32(0)})
    return pd.concat([found, totals[totals["n"] > 0]])


def merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """Equal phrases as one row, with their number and one of their places."""
    rows = pd.concat(parts)
    one, other = rows["fingerprint"].to_numpy(), rows["witness"].to_numpy()
    order = np.argsort(one)
    one, other = one[order], other[order]
    new = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (other[1:] != other[:-1])]))
    return rows.iloc[order[new]].assign(n=np.add.reduceat(rows["n"].to_numpy()[order], new))


def counting(words: int, common: np.ndarray | None, likely: np.ndarray | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in slices(batches):
            places = phrase_places(frame, words, common, likely)
            if len(places):
                held.append(places)
                size += len(places)
            if size > PLACES_HELD:
                held = [merged(held)]
                size = len(held[0])
                if size > PLACES_HELD // 2:
                    yield held.pop()
                    size = 0
        if held:
            yield merged(held)

    return count


def likely_phrases(texts: DataFrame, words: int, common: np.ndarray, least: int) -> np.ndarray:
    """A filter of the phrases that may occur ``least`` times. Only the first halves of
    fingerprints are counted, in packed arrays, which take a small part of the room of
    places. Phrases that share a half count together, so none is missed."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in slices(batches):
            found = phrase_places(frame, words, common, tables=_SYMBOLS[:1])["fingerprint"].to_numpy().view(np.uint64)
            held.append((found >> np.uint64(32)).astype(np.uint32))
            size += len(found)
            if size > SLOTS_HELD:
                yield packed(np.concatenate(held))
                held, size = [], 0
        if size:
            yield packed(np.concatenate(held))

    def packed(slots: np.ndarray) -> pd.DataFrame:
        slots, counts = np.unique(slots, return_counts=True)
        cuts = np.searchsorted(slots, np.arange(1, PARTS, dtype=np.uint64) * (2**32 // PARTS))
        return pd.DataFrame({"part": np.arange(PARTS), "slots": [to_bytes(x) for x in np.split(slots, cuts)],
                             "counts": [to_bytes(x) for x in np.split(np.minimum(counts, least).astype(np.uint32), cuts)]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        slots, which = np.unique(from_bytes(frame["slots"], np.uint32), return_inverse=True)
        often = np.bincount(which, from_bytes(frame["counts"], np.uint32), len(slots)) >= least
        return pd.DataFrame({"fingerprint": (slots[often].astype(np.uint64) << np.uint64(32)).view(np.int64)})

    return filter_of(texts.mapInPandas(count, SLOTS).groupBy("part").applyInPandas(add, "fingerprint long"))


def in_filter(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def filter_of(phrases: DataFrame) -> np.ndarray:
    """A bit map of fixed size (8 MB) of the fingerprints in ``phrases``. However many
    there are, it misses none; the more there are, the more rare phrases it lets pass."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    words = phrases.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(2**(FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """(lang, phrase, n): how often each phrase of up to ``longest`` words occurs in
    the texts of a language, if at least ``least`` times. The empty phrase stands
    for all words of the language.

    Words are runs without spaces and tabs, in lower case for A to Z. Phrases do not
    cross punctuation (. , ; : ! ?) or line ends. A null text is empty, a null
    language is ``und``; other columns are ignored. One pass over the texts for each
    length: a phrase can only be frequent if its beginning and its end are. Most
    pairs of frequent words are still rare, so a pass before theirs rules these out.

    Two phrases with the same fingerprint are told apart by a second one, the
    witness, and each is then read from the text that its own pointer names.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce("lang", F.lit("und")).alias("lang"),
                              F.coalesce("text", F.lit("")).alias("text")), "phrase-texts")
    texts = rows.select("row", F.xxhash64("lang").alias("seed"), "text")
    common, found = None, []
    for words in range(1, longest + 1):
        likely = likely_phrases(texts, words, common, least) if words == 2 else None
        places = texts.mapInPandas(counting(words, common, likely), PLACES)
        counts = places.groupBy("fingerprint", "witness").agg(
            F.sum("n").alias("n"), F.min(F.struct("row", "start", "size")).alias("place")).where(F.col("n") >= least)
        found.append(stored(counts, "frequent-phrases"))
        common = filter_of(found[-1])
    pointers = found[0]
    for more in found[1:]:
        pointers = pointers.unionByName(more)
    phrase = F.substring(F.col("text").cast("binary"), F.col("place.start") + 1, F.col("place.size")).cast("string")
    phrase = F.regexp_replace(F.translate(phrase, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "[ \t]+", " ")
    return pointers.join(rows, F.col("place.row") == rows["row"]).groupBy("lang", phrase.alias("phrase")).agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` strongest phrases of each language:
    (lang, rank, phrase, a, l, r, n, score), by score, then a, then phrase.

    a counts the phrase, n all words of the language. Every cut splits the phrase
    into two parts, counted by l and r; the score is 2,000,000 * a / (l + r), rounded
    down, at the cut where it is lowest (the earliest of several). A phrase is left
    out if a longer one contains it and has at least ``inside`` percent of its count.
    Languages without frequent phrases, and empty tables, give no rows.
    """
    counts = stored(frequent_phrases(docs, longest, least), "phrase-counts")
    words = F.split("phrase", " ")
    candidates = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("head"),
        F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    weakest = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("size(words) > 2").select(
        "lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("length")).select(
        "lang", "a", F.explode(F.expr("transform(sequence(1, size(words) - length + 1), i -> array_join(slice(words, i, length), ' '))"))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.expr("cast(longer as decimal(20, 0)) * 100") < F.expr(f"cast(a as decimal(20, 0)) * {inside}")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
