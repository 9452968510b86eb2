"""Toxicity by a classifier chain: categories are predicted one after another,
each by a linear model that also sees the probabilities of those before it.
In training these are out-of-fold predictions."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
BUCKETS = 2**20
TRAINING_ROWS = 8000
TERMS = 400
FOLDS = 3
THRESHOLD = 0.5
CACHED_WORDS = 400_000


def word_terms(word: str) -> set[int]:
    """Hashed terms of a lower-case word: the word and its first letters, so that inflected forms share terms."""
    forms = {word + "$", *(word[:n] for n in STEMS if len(word) >= n)}
    return {zlib.crc32(f.encode()) % BUCKETS for f in forms}


def term_finder(keep: Callable[[set[int]], tuple[int, ...]]) -> Callable[[str | None], set[int]]:
    known: dict[str, tuple[int, ...]] = {}

    def find(text: str | None) -> set[int]:
        if len(known) > CACHED_WORDS:
            known.clear()
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            if word not in known:
                known[word] = keep(word_terms(word))
            found.update(known[word])
        return found

    return find


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    rate = (y.sum() + 0.01) / (len(y) + 1)
    w[-1] = np.log(rate / (1 - rate))
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(12 if 0 < y.sum() < len(y) else 0):
        p = probability(x[:, :-1], w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit_chain(x: np.ndarray, categories: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """One weight vector per column of ``categories``, in chain order."""
    fold = np.arange(len(x)) % folds
    links = []
    for y in categories.T:
        links.append(logistic(x, y))
        held_out = np.zeros(len(x))
        for k in range(folds):
            held_out[fold == k] = probability(x[fold == k], logistic(x[fold != k], y[fold != k]))
        x = np.column_stack([x, held_out])
    return links


def apply_chain(x: np.ndarray, links: list[np.ndarray]) -> np.ndarray:
    """Probabilities of all categories, one column each."""
    n = x.shape[1]
    for w in links:
        x = np.column_stack([x, probability(x, w)])
    return x[:, n:]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, list[np.ndarray]]:
    """Learn (terms, chain) from at most ``rows`` labelled documents, taken in hash order.

    The labels hold one toxicity flag. Two categories come from it: severe (flagged
    and with more telltale terms than half of the flagged documents) and toxic
    (flagged). Severe is predicted first.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = term_finder(tuple)
        for frame in batches:
            yield pd.DataFrame({"toxic": frame["toxic"], "terms": [
                np.fromiter(find(t), np.int32).tobytes() for t in frame["text"]]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    table = sample.mapInPandas(describe, "toxic int, terms binary").toArrow()
    y = table["toxic"].to_numpy().astype(float)
    found = [np.frombuffer(t.as_buffer(), np.int32) for t in table["terms"]]
    flagged, clean = (np.bincount(np.concatenate([np.zeros(0, np.int32), *(f for f, v in zip(found, y) if v == want)]),
                                  minlength=BUCKETS) for want in (1, 0))
    # Standardised difference between the shares of flagged and clean documents with a term.
    n, m = max(1, y.sum()), max(1, len(y) - y.sum())
    share = (flagged + clean) / (n + m)
    telling = (flagged / n - clean / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-9)
    telling[flagged + clean < 3] = 0
    terms = np.sort(np.argsort(-np.abs(telling), kind="stable")[:TERMS]).astype(np.int32)
    x = np.array([np.isin(terms, f) for f in found], float).reshape(len(y), len(terms))
    hits = x @ (telling[terms] > 5)
    severe = (y == 1) & (hits > np.median(hits[y == 1]) if y.any() else False)
    return terms, fit_chain(x, np.column_stack([severe, y]).astype(float))


def predictor(docs: DataFrame, labels: DataFrame) -> Callable[[], Callable[[pd.Series], np.ndarray]]:
    """Train, and return a maker of functions from texts to (severe, toxic) probabilities."""
    terms, chain = train(docs, labels)
    column = {int(t): i for i, t in enumerate(terms)}

    def start() -> Callable[[pd.Series], np.ndarray]:
        find = term_finder(lambda found: tuple(column[t] for t in found if t in column))

        def predict(texts: pd.Series) -> np.ndarray:
            x = np.zeros((len(texts), len(terms)))
            for i, text in enumerate(texts):
                x[i, list(find(text))] = 1
            return apply_chain(x, chain).T

        return predict

    return start


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: (doc_id, severe, toxic, rejected).

    severe and toxic are probabilities; a document is rejected when toxic reaches
    ``threshold``. Whole texts count; a null or empty text has no terms. Without
    labelled documents nothing is rejected. Other columns are ignored.
    """
    start = predictor(docs, labels)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = start()
        for frame in batches:
            severe, toxic = predict(frame["text"])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "severe": severe, "toxic": toxic, "rejected": toxic >= threshold})

    return docs.select("doc_id", "text").mapInPandas(decide, "doc_id long, severe double, toxic double, rejected boolean")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``toxicity`` does not reject."""
    start = predictor(docs, labels)

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = start()
        for texts in batches:
            yield pd.Series(predict(texts)[1] < threshold)

    return docs.where(clean("text"))
