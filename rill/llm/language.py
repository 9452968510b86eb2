"""Language identification with hyperdimensional profiles: random letter vectors,
permuted by position, are bound into n-gram vectors, bundled per text, and
compared with language prototypes by cosine."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.common import slices

DIMENSIONS = 1024
GRAM = 3
CELLS_AT_ONCE = 8_000_000  # texts times grams
UNKNOWN = "und"
HELD_OUT = 8         # one in so many documents tells how well texts of known languages score
SLACK = 0.5          # a text may score this share of what nearly all of them reach


@cache
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The random vector of +1 and -1 that stands for a letter (0: a gap between words)."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def gram_vectors(letters: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Bind each gram's letter vectors, rotated by their distance to its end."""
    vectors = np.array([letter_vector(int(c)) for c in letters])
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for i in range(GRAM):
        bound *= np.roll(vectors, GRAM - 1 - i, axis=1)[grams // len(letters)**(GRAM - 1 - i) % len(letters)]
    return bound


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bundled gram vectors of each text at unit length (zero if it has no letter), and its number of letters."""
    codes = [np.frombuffer(f" {(t or '').lower()} ".encode("utf-32-le", "replace"), np.uint32) for t in texts]
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    code = np.concatenate(codes)
    code = np.where(letter_table()[code], code, 0)
    n_letters = np.bincount(owner[code > 0], minlength=len(codes))
    keep = np.append(True, (code[1:] > 0) | (code[:-1] > 0))  # runs of other characters are one gap
    code, owner = code[keep], owner[keep]
    symbol, letters = pd.factorize(code)
    gram = np.zeros(max(0, len(code) - GRAM + 1), np.int64)
    for i in range(GRAM):
        gram = gram * len(letters) + symbol[i:len(gram) + i]
    whole = owner[:len(gram)] == owner[GRAM - 1:]
    number, grams = pd.factorize(gram[whole])
    cell = owner[:len(gram)][whole]
    sums = np.zeros((len(codes), DIMENSIONS), np.float32)
    step = max(1, min(8192, CELLS_AT_ONCE // len(codes)))
    for a in range(0, len(grams), step):
        part = grams[a:a + step]
        here = (number >= a) & (number < a + len(part)) if len(grams) > step else slice(None)
        counts = np.bincount(cell[here] * len(part) + number[here] - a, minlength=len(codes) * len(part))
        sums += counts.reshape(len(codes), -1).astype(np.float32) @ gram_vectors(letters, part).astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), n_letters


def prototypes(docs: DataFrame, learn: Column) -> tuple[list[str], np.ndarray]:
    """The languages of the rows where ``learn`` holds, and one unit vector each.

    A prototype bundles its documents' profiles. What all languages have in common is taken out.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in slices(batches):
            vectors, _ = profiles(list(frame["text"]))
            lang = frame["lang"].to_numpy()
            for name in set(lang):
                sums[name] = sums.get(name, 0) + vectors[lang == name].sum(axis=0, dtype=float)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    parts = docs.where(learn & F.col("lang").isNotNull()).select("lang", "text").mapInPandas(bundle, "lang string, vector array<double>")
    added = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    frame = added.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("vector")).orderBy("lang").toPandas()
    if frame.empty:
        return [], np.zeros((0, DIMENSIONS))
    vectors = np.array(frame["vector"].to_list(), float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    if len(vectors) > 1:
        vectors -= vectors.mean(axis=0)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return list(frame["lang"]), vectors


def recogniser(langs: list[str], vectors: np.ndarray) -> Callable[[list[str | None]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function from texts to their languages, scores and numbers of letters."""
    names = np.array([*langs, UNKNOWN], object)

    def recognise(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, n_letters = profiles(texts)
        cosines = np.column_stack([found @ vectors.T, np.full(len(found), -2.0)])
        best = np.where((n_letters > 0) & bool(langs), cosines.argmax(axis=1), len(langs))
        return names[best], np.where(best < len(langs), np.clip(cosines.max(axis=1), 0, 1), 0.0), n_letters

    return recognise


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per row of ``docs``: (doc_id, lang_pred, score).

    Learns from text and lang of the rows where ``learn`` holds; predictions see
    the whole text only. score is the cosine with the nearest prototype, at least
    0. A text without letters (null, empty, digits) gets ``und`` and 0, as does
    every text if there is nothing to learn from. Ties go to the first language
    in alphabetical order.
    """
    recognise = recogniser(*prototypes(docs, learn))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(batches):
            langs, scores, _ = recognise(list(frame["text"]))
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "lang_pred": langs, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def size_class(n_letters: np.ndarray) -> np.ndarray:
    """Texts with about as many letters, within a factor of two, are in one class."""
    return np.log2(np.maximum(n_letters, 1)).astype(np.int32)


def least_scores(docs: DataFrame, learn: Column) -> np.ndarray:
    """For each size class, the score below which a text is in none of the learned languages.

    Documents held out from learning, and their beginnings, show what texts of a
    known language score at each length. Those whose label seems wrong are left out.
    """
    held_out = F.crc32("text") % HELD_OUT == 0
    langs, vectors = prototypes(docs, learn & ~held_out)
    recognise = recogniser(langs, vectors)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(batches, limit=30_000):
            starts = [[text, *(text[:2**k] for k in range(1, len(text).bit_length()))] for text in frame["text"]]
            found, scores, n_letters = recognise([text for group in starts for text in group])
            owner = np.repeat(np.arange(len(starts)), [len(group) for group in starts])
            whole = np.searchsorted(owner, np.arange(len(starts)))
            right = (found[whole] == frame["lang"].to_numpy())[owner]
            yield pd.DataFrame({"size": size_class(n_letters), "score": scores})[right & (n_letters > 0)]

    found = docs.where(learn & held_out & F.col("lang").isin(langs)).select("lang", "text").mapInPandas(score, "size int, score double")
    limits = np.full(64, np.nan)
    for size, limit in found.groupBy("size").agg(F.percentile_approx("score", 0.01)).collect():
        limits[size] = SLACK * limit
    return pd.Series(limits).ffill().fillna(0).to_numpy()


def in_known_language(docs: DataFrame, learn: Column) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in a language of the rows where ``learn`` holds.

    Texts without letters go, and so do those that are less like every learned
    language than held-out texts of their length are like their own.
    """
    recognise = recogniser(*prototypes(docs, learn))
    limits = least_scores(docs, learn)

    def accepted(texts: list[str | None]) -> np.ndarray:
        langs, scores, n_letters = recognise(texts)
        return (langs != UNKNOWN) & (scores >= limits[size_class(n_letters)])

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        parts = slices([texts.to_frame("text")])
        return pd.Series(np.concatenate([np.zeros(0, bool), *(accepted(list(p["text"])) for p in parts)]).astype(bool))

    return docs.where(known("text"))
