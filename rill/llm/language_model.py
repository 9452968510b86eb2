"""A hierarchical Pitman-Yor language model. Each word has a restaurant for the words
that follow it. They all share one parent, the restaurant of words without context,
which draws new tables from a model that spells words byte by byte. There, the
restaurant of each context (the bytes before) has the next shorter context as its
parent. Seating is sampled by Gibbs sweeps, among the words that follow a word and among
the bytes, whose predictions are averaged over the sweeps. All words that training never
saw are one outcome, so that probabilities compare with those of word counts.

A task describes its documents once, as a block with its own vocabulary. What a
block asks about its words, pairs of words and grams is dealt out by hash in packed
arrays, so each is moved once per block and not once per occurrence, and the pairs of
a frequent word are shared out among all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.common import LOWER, from_bytes, mix, shuffle_partitions, slices, span_hashes, stored, to_bytes

CONTEXT = 5          # bytes before a byte that its restaurant sees
HALF = np.uint64(32)
START, END = b"\n", b" "  # never part of a word
DISCOUNT, STRENGTH = 0.7, 0.5
# Strengths of the restaurants behind a word; the one that best predicts each training word from all others is taken.
WORD_STRENGTHS = (0.5, 5, 50, 500, 5000)
SEATING_STRENGTH = 50  # while words are seated, before one of these is taken
SWEEPS, BURN_IN = 6, 2
WORD_SWEEPS = 3
BLOCK = 15_000_000   # characters
WORDS = 20_000       # spelled at a time, as each byte takes many times its size

BLOCKS = ("block long, doc_id long, held_out boolean, tokens binary, words binary, bucket int, "
          "word_keys binary, word_counts binary, pairs binary, pair_counts binary, grams binary, gram_counts binary")
PAIRS = "block long, bucket int, pair_counts binary, pair_tables binary, word_keys binary, word_tables binary, word_served binary"
ANSWERS = ("block long, bucket int, counts binary, tables binary, served binary, first binary, scores binary, "
           "tokens long, types long, customers long")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
          "known_scores array<double>, left_out array<double>, spelled double")


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(owner, gram) for each byte of each word and its end. A gram packs the byte and its context."""
    data = np.frombuffer(b"".join([START * CONTEXT + w + END for w in words]), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(owner)) + (owner + 1) * CONTEXT
    gram = np.zeros(len(at), np.int64)
    for i in range(CONTEXT, -1, -1):
        gram = gram << 8 | data[at - i]
    return owner, gram


def spelled_grams(words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of all words, and how often they occur if each word does ``counts`` times."""
    found, uses = [], []
    for a in range(0, len(words), WORDS):
        owner, gram = spelled(words[a:a + WORDS])
        grams, which = np.unique(gram, return_inverse=True)
        found.append(grams)
        uses.append(np.bincount(which, counts[a:a + WORDS][owner], len(grams)))
    grams, which = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(which, np.concatenate(uses), len(grams)).astype(np.int64)


def spellings(words: list[bytes], grams: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Probability of each word's bytes, by the scores of their distinct grams."""
    found = []
    for a in range(0, len(words), WORDS):
        owner, gram = spelled(words[a:a + WORDS])
        found.append(np.bincount(owner, scores[np.searchsorted(grams, gram)]))
    return 10 ** np.concatenate(found)


def to_steps(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, whose high bytes are mostly 0."""
    return to_bytes(np.diff(keys, prepend=keys.dtype.type(0)))


def from_steps(arrays: pd.Series) -> np.ndarray:
    """The keys of all ``arrays`` in one."""
    return np.concatenate([np.zeros(0, np.int64), *(np.cumsum(from_bytes([a])) for a in arrays)])


def dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``keys`` by bucket, and where each bucket begins in it."""
    bucket = (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    if buckets < 2**16:  # small numbers are sorted much faster
        bucket = bucket.astype(np.uint16)
    order = order[np.argsort(bucket[order], kind="stable")]
    return order, np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))


def word_keys(words: list[bytes]) -> np.ndarray:
    keys = np.zeros(len(words), np.uint64)
    for a in range(0, len(words), WORDS):
        some = words[a:a + WORDS]
        data = np.frombuffer(b"".join(some), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)))
        starts = np.append(0, ends[:-1])
        filled = np.flatnonzero(ends > starts)
        keys[a + filled] = span_hashes(data, starts[filled], ends[filled])
    return keys


def pair_codes(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as one number. Every text closes with an
    end, so the first word of a text follows an end."""
    codes = np.roll(tokens, 1).astype(np.int64)
    codes <<= 32
    codes |= tokens
    return codes


def word_pairs(distinct: np.ndarray, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """Deal distinct codes of pairs to buckets: (their order, keys of the pairs, words
    before, words, where each bucket begins). A key has half of each word's key."""
    before, word = distinct >> 32, distinct & 0xFFFFFFFF
    pairs = keys[before] >> HALF << HALF | keys[word] >> HALF
    order, first = dealt(pairs, buckets)
    return order, pairs[order], before[order], word[order], first


def describe(docs: DataFrame, held_out: Column, buckets: int) -> DataFrame:
    """Blocks of documents: a row per document, one with the block's words, and one per bucket of questions."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 24
        frames, size = [], 0
        for frame in slices(batches):
            frames.append(packed(frame))
            size += int(frame["text"].str.len().sum())
            if size > BLOCK:
                yield from finish(number, frames)
                number, frames, size = number + 1, [], 0
                known.clear()
        if frames:
            yield from finish(number, frames)

    known: dict[bytes, int] = {}

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        """Replace texts by the numbers of their words."""
        tokens = []
        for text in frame["text"]:
            words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
            words.append(b"")
            tokens.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
        return pd.DataFrame({"doc_id": frame["doc_id"], "held_out": frame["held_out"], "tokens": tokens})

    def finish(number: int, frames: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = list(known)
        uses = sum(np.bincount(np.concatenate(frame["tokens"].to_list()), minlength=len(words)) for frame in frames)
        order = np.argsort(-uses, kind="stable")  # small numbers for frequent words, which compress better
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        for frame in frames:
            frame["tokens"] = [place[t] for t in frame["tokens"]]
            yield frame.assign(block=number, tokens=[to_bytes(t) for t in frame["tokens"]]).reindex(columns=names)
        words = [words[i] for i in order]
        keys = word_keys(words)
        tokens = np.concatenate([t for frame in frames for t in frame["tokens"]])
        trained = np.concatenate([np.full(len(t), not held) for frame in frames for t, held in zip(frame["tokens"], frame["held_out"])])
        counts = np.bincount(tokens[trained], minlength=len(words))
        # Sorted copies need far less memory than each token's place among the pairs.
        codes = pair_codes(tokens)
        used = np.sort(codes[trained])
        distinct = np.unique(codes)
        del codes, tokens, trained
        pair_counts = np.searchsorted(used, distinct, "right") - np.searchsorted(used, distinct)
        del used
        order, pairs, _, _, begin = word_pairs(distinct, keys, buckets)
        pair_counts = pair_counts[order]
        grams, uses = spelled_grams(words, counts)
        order, start = dealt(grams, buckets)
        grams, uses = grams[order], uses[order]
        order, first = dealt(keys >> HALF, buckets)
        keys, counts = keys[order], counts[order]
        yield pd.DataFrame({"block": [number], "words": [END.join(words)]}).reindex(columns=names)
        yield pd.DataFrame({
            "block": number, "bucket": np.arange(buckets),
            "word_keys": [to_steps(keys[a:b]) for a, b in zip(first, first[1:])],
            "word_counts": [to_bytes(counts[a:b]) for a, b in zip(first, first[1:])],
            "pairs": [to_steps(pairs[a:b]) for a, b in zip(begin, begin[1:])],
            "pair_counts": [to_bytes(pair_counts[a:b]) for a, b in zip(begin, begin[1:])],
            "grams": [to_steps(grams[a:b]) for a, b in zip(start, start[1:])],
            "gram_counts": [to_bytes(uses[a:b]) for a, b in zip(start, start[1:])]}).reindex(columns=names)

    names = [c.split()[0] for c in BLOCKS.split(", ")]
    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInPandas(read, BLOCKS)


def summed(keys: pd.Series, counts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys over all packed arrays, their total counts, and each key's position among them."""
    all_keys = from_steps(keys)
    distinct, which = np.unique(all_keys, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, which, from_bytes(counts))
    return distinct, totals, which


def seat(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, rng: np.random.Generator, strength: float = STRENGTH) -> np.ndarray:
    """Seat all customers of each dish anew; returns its number of tables.

    ``others`` counts the restaurant's tables with other dishes, ``parent`` is the
    dish's probability in the parent restaurant. Customers come one by one at
    first, later in groups of an eighth of those seated.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        here, own = seated[waiting], tables[waiting]
        group = np.minimum(np.maximum(1, here // 8), customers[waiting] - here)
        new = (strength + DISCOUNT * (others[waiting] + own)) * parent[waiting]
        tables[waiting] += rng.binomial(group, new / (new + here - DISCOUNT * own))
        seated[waiting] += group
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


def sample_restaurants(grams: np.ndarray, counts: np.ndarray, top: np.ndarray, seed: int) -> np.ndarray:
    """Average predictive probability of each gram's last byte after its context.

    ``grams`` are distinct and hold all grams with the same last two context bytes, and
    so whole trees of restaurants but for the top; ``top`` has each gram's probability after one byte. Grams without
    customers are predicted from their parents.
    """
    rng = np.random.default_rng(seed)
    parents, rooms = [], []
    dish = grams
    for size in range(CONTEXT, 1, -1):
        rooms.append(np.unique(dish >> 8, return_inverse=True)[1])
        shorter, parent = np.unique(dish & (1 << 8 * size) - 1, return_inverse=True)
        parents.append(parent)
        if size > 2:
            dish = shorter
    base = np.zeros(len(dish))
    inward = np.arange(len(grams))
    for parent in parents[:-1]:
        inward = parent[inward]
    base[inward] = top
    customers, tables = [counts], []
    for parent, room in zip(parents, rooms):
        tables.append(np.minimum(customers[-1], 1))
        customers.append(np.bincount(parent, tables[-1]).astype(np.int64))

    def predicted() -> list[np.ndarray]:
        """From the top down: probabilities in each level's parents, and last those of the grams."""
        levels = [base]
        for level in range(len(rooms) - 1, -1, -1):
            room = rooms[level]
            people, held = np.bincount(room, customers[level])[room], np.bincount(room, tables[level])[room]
            levels.append((customers[level] - DISCOUNT * tables[level] + (STRENGTH + DISCOUNT * held) * levels[-1])
                          / (STRENGTH + people))
            if level:
                levels[-1] = levels[-1][parents[level - 1]]
        return levels

    total = np.zeros(len(grams))
    for sweep in range(SWEEPS):
        above = predicted()[-2::-1]
        for level, room in enumerate(rooms):
            others = np.bincount(room, tables[level])[room] - tables[level]
            tables[level] = seat(customers[level], others, above[level], rng)
            if level + 1 < len(rooms):
                customers[level + 1] = np.bincount(parents[level], tables[level]).astype(np.int64)
        if sweep >= BURN_IN:
            total += predicted()[-1]
    return total / (SWEEPS - BURN_IN)


def learn(questions: DataFrame, buckets: int) -> DataFrame:
    """(bucket, gram, score): log10 probability of every gram that any text has."""
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        grams, totals, _ = summed(frame["grams"], frame["gram_counts"])
        return pd.DataFrame({"gram": grams, "n": totals})

    totals = stored(questions.select("bucket", "grams", "gram_counts").groupBy("bucket").applyInPandas(add, "gram long, n long"), "grams")
    # At most 256 * 256 pairs of a byte and the one before it.
    pairs = np.zeros(65536)
    for pair, n in totals.groupBy(F.col("gram").bitwiseAND(65535)).agg(F.sum("n")).collect():
        pairs[pair] = n
    pairs = pairs.reshape(256, 256)
    pairs = (pairs + 1 / 256) / (pairs.sum(axis=1, keepdims=True) + 1)

    def sample(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("gram")
        grams = frame["gram"].to_numpy()
        found = sample_restaurants(grams, frame["n"].to_numpy(), pairs[grams >> 8 & 255, grams & 255], int(grams[0]) & 0xFFFFFF)
        bucket = (mix(grams.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        return pd.DataFrame({"bucket": bucket, "gram": grams, "score": np.log10(found)})

    family = F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND(65535)), F.lit(buckets))
    return stored(totals.groupBy(family.alias("families")).applyInPandas(sample, "bucket int, gram long, score double"), "restaurants")


def seat_words(room: np.ndarray, dish: np.ndarray, counts: np.ndarray, share: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables that each word (dish) has in the restaurant of the word before (room), by Gibbs sweeps.

    The pairs are distinct and a random ``share`` of all. They hold about that share
    of each restaurant's tables and of each word's customers in the shared parent, so
    the rest is estimated from them, always without the pair that is seated.
    """
    tables = np.minimum(counts, 1)
    again = np.flatnonzero(counts > 1)  # a single customer has one table
    for _ in range(WORD_SWEEPS):
        own = tables[again]
        others = (np.bincount(room, tables)[room[again]] - own) / share
        parent = (np.bincount(dish, tables)[dish[again]] - own) / max(tables.sum(), 1)
        tables[again] = seat(counts[again], others, parent, rng, SEATING_STRENGTH)
    return tables


def count_pairs(questions: DataFrame, buckets: int) -> DataFrame:
    """Total counts and tables of each block's pairs; and, without a block, how many tables
    a word's restaurant has and how many serve the word, by the half of its key that pairs have."""
    def add(asked: pd.DataFrame) -> pd.DataFrame:
        pairs, totals, which = summed(asked["pairs"], asked["pair_counts"])
        ends = np.cumsum(asked["pairs"].str.len() // 8)[:-1]
        used = totals > 0
        befores, room = np.unique((pairs[used].view(np.uint64) >> HALF).astype(np.uint32), return_inverse=True)
        words, dish = np.unique(pairs[used].astype(np.uint32), return_inverse=True)
        tables = np.zeros(len(pairs), np.int64)
        tables[used] = seat_words(room, dish, totals[used], 1 / buckets, np.random.default_rng(int(asked["bucket"].iloc[0])))
        halves = np.union1d(befores, words).astype(np.int64)
        held, served = np.zeros((2, len(halves)), np.int64)
        held[np.searchsorted(halves, befores)] = np.bincount(room, tables[used])
        served[np.searchsorted(halves, words)] = np.bincount(dish, tables[used])
        order, first = dealt(halves, buckets)
        held, served = held[order], served[order]
        totals, tables = totals.astype(np.float32), tables.astype(np.float32)  # half the size, and exact up to 16 million
        halves = halves[order]
        return pd.concat([
            pd.DataFrame({"block": asked["block"], "bucket": asked["bucket"],
                          "pair_counts": [to_bytes(x) for x in np.split(totals[which], ends)],
                          "pair_tables": [to_bytes(x) for x in np.split(tables[which], ends)],
                          "word_keys": None, "word_tables": None, "word_served": None}),
            pd.DataFrame({"block": -1, "bucket": np.arange(buckets), "pair_counts": None, "pair_tables": None,
                          "word_keys": [to_steps(halves[a:b]) for a, b in zip(first, first[1:])],
                          "word_tables": [to_bytes(held[a:b]) for a, b in zip(first, first[1:])],
                          "word_served": [to_bytes(served[a:b]) for a, b in zip(first, first[1:])]})])

    asked = questions.select("block", "bucket", "pairs", "pair_counts")
    return stored(asked.groupBy("bucket").applyInPandas(add, PAIRS), "word-pairs")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs``: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are a text's words, with A to Z in lower case, and one end. The model
    and the counts come from the rows that are not held out. score is the model's
    log10 probability of the text, base_score that of smoothed word counts, and
    n_known the number of tokens seen in training; the others count as one and the
    same unknown word. A null or empty text is just an end. With nothing to learn
    from, all tokens are unknown, which is then certain (score 0). Other columns are
    ignored, and no rows give no rows.
    """
    buckets = shuffle_partitions(docs.sparkSession)
    blocks = stored(describe(docs, F.coalesce(held_out, F.lit(False)), buckets), "text-blocks")
    questions = blocks.where("bucket is not null").drop("doc_id", "held_out", "tokens", "words")

    def answer(asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        told, asked = asked[asked["block"] < 0], asked[asked["block"] >= 0]
        words, totals, which = summed(asked["word_keys"], asked["word_counts"])
        halves, tables, _ = summed(told["word_keys"], told["word_tables"])
        served = summed(told["word_keys"], told["word_served"])[1]
        halves = np.append(halves, -1)
        half = (words.view(np.uint64) >> HALF).astype(np.int64)
        at = np.searchsorted(halves[:-1], half)
        tables, served = (np.where((halves[at] == half) & (totals > 0), np.append(x, 0)[at], 0) for x in (tables, served))
        model = model.sort_values("gram")
        scores = model["score"].to_numpy(np.float32)[np.searchsorted(model["gram"], from_steps(asked["grams"]))]
        word_ends = np.cumsum(asked["word_keys"].str.len() // 8)[:-1]
        gram_ends = np.cumsum(asked["grams"].str.len() // 8)[:-1]
        first = np.zeros(len(which), bool)
        first[np.unique(which, return_index=True)[1]] = True
        once = np.arange(len(asked)) == 0  # totals of the bucket, told once
        return pd.DataFrame({
            "block": asked["block"], "bucket": asked["bucket"],
            "counts": [to_bytes(x) for x in np.split(totals[which], word_ends)],
            "tables": [to_bytes(x) for x in np.split(tables[which], word_ends)],
            "served": [to_bytes(x) for x in np.split(served[which], word_ends)],
            "first": [x.tobytes() for x in np.split(first, word_ends)],
            "scores": [to_bytes(x) for x in np.split(scores, gram_ends)],
            "tokens": once * totals.sum(), "types": once * (totals > 0).sum(), "customers": once * served.sum()})

    model = learn(questions, buckets)
    pairs = count_pairs(questions, buckets)
    asked = questions.select("block", "bucket", "word_keys", "word_counts", "grams").unionByName(
        pairs.where("block < 0").select("block", "bucket", "word_keys", "word_tables", "word_served"), allowMissingColumns=True)
    answers = stored(asked.groupBy("bucket").cogroup(model.groupBy("bucket")).applyInPandas(answer, ANSWERS), "answers")
    train_tokens, types, customers = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("types"), F.sum("customers")).first())

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("bucket")
        pair_counts, pair_tables = (from_bytes(found[c].dropna(), np.float32) for c in ("pair_counts", "pair_tables"))
        found = found[found["counts"].notna()]
        listed = texts["words"].notna()
        words = texts["words"][listed].iloc[0].split(END)
        keys = word_keys(words)
        answered = np.argsort(dealt(keys >> HALF, buckets)[0])  # where each word's answers are
        counts, held, served = (from_bytes(found[c])[answered] for c in ("counts", "tables", "served"))
        first = np.frombuffer(b"".join(found["first"]), bool)[answered]
        gram_scores = from_bytes(found["scores"], np.float32)
        grams, _ = spelled_grams(words, counts)
        by_gram = np.empty(len(grams))
        by_gram[dealt(grams, buckets)[0]] = gram_scores
        spelling = spellings(words, grams, by_gram)
        known = counts > 0
        # The shared parent's customers are the tables of all restaurants. It has one table
        # per known word; a new table has a word as the bytes spell it.
        chance = (served - DISCOUNT + (STRENGTH + DISCOUNT * types) * spelling) / (STRENGTH + customers)
        listed_here = spelling[known & first].sum()
        base = np.log10((counts + 1) / (train_tokens + types + 1))
        texts = texts[~listed]
        tokens = from_bytes(texts["tokens"], np.int32)
        codes = pair_codes(tokens)
        distinct = np.unique(codes)
        order, _, before, word, _ = word_pairs(distinct, keys, buckets)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        which = place[np.searchsorted(distinct, codes)]
        del codes
        shared = np.where(known, chance, 1)[word]
        people, tables = counts[before], held[before]
        text = np.repeat(np.arange(len(texts)), texts["tokens"].str.len() // 4)
        trained = np.bincount(which[~texts["held_out"].to_numpy(bool)[text]], minlength=len(word))
        # One customer less, to be predicted from the others.
        taken = np.minimum(pair_counts, 1)
        left = pair_counts - taken
        left_tables = np.minimum(pair_tables, left)
        known_scores, left_out = [], []
        for strength in WORD_STRENGTHS:
            # A new table in the restaurant of the word before has a word as the shared parent serves it.
            found_scores = np.log10((pair_counts - DISCOUNT * pair_tables + (strength + DISCOUNT * tables) * shared) / (strength + people))
            known_scores.append(np.bincount(text, found_scores[which]))
            others = (left - DISCOUNT * left_tables + (strength + DISCOUNT * (tables - pair_tables + left_tables)) * shared) / (
                strength + people - taken)
            left_out.append(float(trained @ np.log10(others)))
        return pd.DataFrame({
            "doc_id": texts["doc_id"].to_numpy(), "held_out": texts["held_out"].to_numpy(),
            "n_tokens": np.bincount(text), "n_known": np.bincount(text, known[tokens]).astype(np.int64),
            "base_score": np.bincount(text, base[tokens]), "known_scores": list(np.stack(known_scores, axis=1)),
            "left_out": [left_out if i == 0 else None for i in range(len(texts))],
            "spelled": np.where(np.arange(len(texts)) == 0, listed_here, 0.0)})

    found = answers.unionByName(pairs.where("block >= 0").select("block", "bucket", "pair_counts", "pair_tables"), allowMissingColumns=True)
    texts = blocks.where("bucket is null").select("block", "doc_id", "held_out", "tokens", "words")
    scores = stored(texts.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(score, SCORES), "text-scores")
    # What the spelling model leaves for words that are not known.
    listed, *left_out = scores.agg(F.sum("spelled"), *[F.sum(F.col("left_out")[i]) for i in range(len(WORD_STRENGTHS))]).first()
    rest = max(1 - (listed or 0), 1e-9)
    best = max(range(len(WORD_STRENGTHS)), key=lambda i: left_out[i] or 0)
    unknown = float(np.log10(rest * (STRENGTH + DISCOUNT * types) / (STRENGTH + customers)))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score",
                         (F.col("known_scores")[best] + (F.col("n_tokens") - F.col("n_known")) * unknown).alias("score"))
