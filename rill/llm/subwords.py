"""Subword segmentation with seeded merge dropout: merges are taken by priority, and
each is skipped if a draw for its place in the text says so. The same word can be cut
in many ways, and every cut decodes to the text."""

from __future__ import annotations

import heapq
import math
import os
import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rill.llm.common import mix, slices

GAP = "▁"  # stands for a space in the vocabulary
CHUNK = re.compile(f"{GAP}*[^{GAP}]+|{GAP}+")
LONG = 64  # characters of a chunk that are merged with an agenda
COLUMNS = 8192  # chunks that are merged side by side
PLACES = 7  # bits for a place in a chunk, below its rank
NEVER = 2**60


def following(draw):
    """The next draw, of a number or of an array."""
    if isinstance(draw, int):
        return (draw * 6364136223846793005 + 1442695040888963407) % 2**64
    return draw * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Segmenter:
    """Encode and decode with the merges of a SentencePiece model.

    ``dropout`` is the share of merges to skip (0: the model's own segmentation).
    Every chunk (a word with its spaces) of every text has draws of its own. Chunks are
    merged side by side, each different one once without and each that skips merges anew.

    The parts of a chunk are numbered: pieces by their ids, and characters that are no
    piece, which are written as bytes, by their code points after all ids.
    """

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 0) -> None:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.priority: dict[str, int] = {}
        self.decoded: list[bytes] = []
        for i in range(pieces.vocab_size()):
            name = pieces.id_to_piece(i)
            self.decoded.append(bytes((int(name[3:5], 16),)) if pieces.is_byte(i) else name.replace(GAP, " ").encode())
            if pieces.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                self.ids[name] = i
                self.priority[name] = int(-pieces.get_score(i))
        self.dropout = dropout
        self.per_log = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0
        self.seed = int(mix(np.array([seed % 2**64], np.uint64))[0])
        self.size = len(self.decoded)
        self.characters = np.arange(self.size, self.size + sys.maxunicode + 1, dtype=np.int32)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        pairs = [(self.part(name[:i]) << 32 | self.part(name[i:]), self.priority[name] << PLACES, number)
                 for name, number in self.ids.items() for i in range(1, len(name))
                 if (i == 1 or name[:i] in self.ids) and (i == len(name) - 1 or name[i:] in self.ids)]
        # Keys of all pairs that merge, in order, their ranks and what they become.
        self.pairs, self.ranks, self.merged = np.array([*sorted(pairs), (2**63 - 1, NEVER, -1)], np.int64).T.copy()

    def part(self, text: str) -> int:
        return self.ids[text] if text in self.ids else self.size + ord(text)

    def passed(self, draw):
        """How many merges pass until the next is skipped, for a draw or an array of them."""
        if isinstance(draw, int):
            return int(math.log(((draw >> 11) + 1) * 2.0**-53) * self.per_log)
        return (np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) * self.per_log).astype(np.int64)

    def look_up(self, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of pairs of parts (NEVER if they do not merge), and what they become."""
        keys = one << 32 | other
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.ranks[at], NEVER), self.merged[at]

    def merge_columns(self, parts: np.ndarray, at: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        """Merge neighbouring parts in each column, best first, until none is left to merge.

        Leaves out the merge whose turn is ``at``, and later ones as drawn. Returns the
        columns with -1 where no part is left, the turns that were skipped with their
        columns, and how many merges had their turn.
        ``parts`` begins and ends with a row of -1.
        """
        height, n = parts.shape
        places = np.arange(height)[:, None]
        rank, merged = np.full((height, n), NEVER), np.zeros((height, n), np.int64)
        rank[:-1], merged[:-1] = self.look_up(parts[:-1], parts[1:])
        rank |= places
        after, before = (np.repeat(places + step, n, axis=1).ravel() for step in (1, -1))
        part, ranks, merged = parts.ravel(), rank.ravel(), merged.ravel()
        turns, turn, left_out = np.zeros(n, np.int64), 0, []
        while True:
            best = rank.min(axis=0)
            column = np.flatnonzero(best < NEVER)
            if not len(column):
                return parts, left_out, turns
            turns[column] += 1
            i = best[column] & (1 << PLACES) - 1
            skipped = at[column] == turn
            if skipped.any():
                those = column[skipped]
                left_out.append((turn, those))
                ranks[i[skipped] * n + those] = NEVER
                draws[those] = following(draws[those])
                at[those] += 1 + self.passed(draws[those])
                column, i = column[~skipped], i[~skipped]
            here = i * n + column
            gone = after[here] * n + column
            k, h = after[gone], before[here]
            right, left = k * n + column, h * n + column
            part[here], part[gone], ranks[gone] = merged[here], -1, NEVER
            after[here], before[right] = k, i
            for cell, other, place in ((here, right, i), (left, here, h)):
                found, merged[cell] = self.look_up(part[cell], part[other])
                ranks[cell] = found | place
            turn += 1

    def merge_all(self, words: list[str], which: np.ndarray, at: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge the chunks ``which`` of ``words``: (all parts, where each chunk's begin, their number, turns)."""
        letters = self.characters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        order = np.argsort(sizes, kind="stable")
        short = int(np.searchsorted(sizes[order], LONG, "right"))
        found, count, turns = [np.zeros(0, np.int64)], np.zeros(len(which), np.int64), np.zeros(len(which), np.int64)
        for a in range(0, short, COLUMNS):
            some = order[a:min(a + COLUMNS, short)]
            place = np.arange(-1, sizes[some[-1]] + 1)[:, None]
            inside = (place >= 0) & (place < sizes[some])
            parts = np.where(inside, letters[np.where(inside, first[some] + place, 0)], np.int64(-1))
            parts, _, turns[some] = self.merge_columns(parts, at[some], draws[some])
            left = parts.T >= 0
            found.append(parts.T[left])
            count[some] = left.sum(axis=1)
        for i in order[short:].tolist():
            pieces, _, turns[i] = self.merge(words[which[i]], int(at[i]), int(draws[i]))
            found.append(np.array([self.part(p) for p in pieces], np.int64))
            count[i] = len(pieces)
        start = np.empty(len(which), np.int64)
        start[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate(found), start, count, turns

    def merge(self, chunk: str, at: int, draw: int) -> tuple[list[str], tuple[int, ...], int]:
        """One chunk's pieces, the turns that were skipped, and how many merges had their turn."""
        if len(chunk) > LONG:
            return self.merge_long(chunk, at, draw)
        parts = np.array([-1, *map(self.part, chunk), -1])[:, None]
        parts, skipped, turns = self.merge_columns(parts, np.array([at]), np.array([draw], np.uint64))
        starts = (np.flatnonzero(parts[:, 0] >= 0) - 1).tolist()
        return [chunk[a:b] for a, b in zip(starts, [*starts[1:], len(chunk)])], tuple(turn for turn, _ in skipped), int(turns[0])

    def merge_long(self, chunk: str, at: int, draw: int) -> tuple[list[str], tuple[int, ...], int]:
        """The same as ``merge``, with an agenda, so that time hardly grows faster than the chunk."""
        priority, turn, skipped = self.priority, 0, ()
        part: list[str | None] = list(chunk)
        size = len(part)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(priority[a + b], i, a + b) for i, (a, b) in enumerate(zip(chunk, chunk[1:])) if a + b in priority]
        heapq.heapify(agenda)
        while agenda:
            _, i, merged = heapq.heappop(agenda)
            j = after[i] if part[i] is not None else size
            if j >= size or part[i] + part[j] != merged:
                continue
            turn += 1
            if turn - 1 == at:
                skipped += (turn - 1,)
                draw = following(draw)
                at += 1 + self.passed(draw)
                continue
            part[i], part[j] = merged, None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (pair := merged + part[k]) in priority:
                    heapq.heappush(agenda, (priority[pair], i, pair))
            h = before[i]
            if h >= 0 and (pair := part[h] + merged) in priority:
                heapq.heappush(agenda, (priority[pair], h, pair))
        return [piece for piece in part if piece is not None], skipped, turn

    def encode_all(self, texts: list[str], places: list[int]) -> list[np.ndarray]:
        """Ids of each text. Its place (say, a document's id) varies the draws."""
        seen: dict[str, int] = {"": 0}  # the sign for a space itself, which is written as bytes
        chunks: list[int] = []
        ends = []
        for text in texts:
            for n, plain in enumerate(f" {text}".split(GAP) if text else ()):
                if n:
                    chunks.append(0)
                chunks += [seen.setdefault(chunk, len(seen)) for chunk in CHUNK.findall(plain.replace(" ", GAP))]
            ends.append(len(chunks))
        word = np.array(chunks, np.int64)
        sizes = np.diff(ends, prepend=0)
        never = np.full(len(seen), NEVER)
        parts, start, count, turns = self.merge_all(list(seen), np.arange(len(seen)), never, never.astype(np.uint64))
        parts, start[0], count[0] = np.append(parts, self.size + ord(GAP)), len(parts), 1
        start, count = start[word], count[word]
        if self.dropout:
            drawn = np.append(0, np.cumsum(word > 0))
            seeds = mix(np.array([place % 2**64 ^ self.seed for place in places], np.uint64))
            number = drawn[:-1] - np.repeat(drawn[np.array(ends, np.int64) - sizes], sizes)
            draws = mix(np.repeat(seeds, sizes) + number.astype(np.uint64))
            first = self.passed(draws)
            some = np.flatnonzero((first < turns[word]) & (word > 0))
            anew, begin, count[some], _ = self.merge_all(list(seen), word[some], first[some], draws[some])
            start[some] = begin + len(parts)
            parts = np.concatenate([parts, anew])
        ids = parts[ranges(start, count)]
        ends = np.append(0, np.cumsum(count))[ends]
        spelled = np.flatnonzero(ids >= self.size)
        if len(spelled):
            letters = [[self.bytes[b] for b in chr(c).encode("utf-8", "replace")] for c in (ids[spelled] - self.size).tolist()]
            lengths = np.ones(len(ids), np.int64)
            lengths[spelled] = [len(x) for x in letters]
            after = np.append(0, np.cumsum(lengths))
            ids, ends = np.repeat(ids, lengths), after[ends]
            ids[ranges(after[spelled], lengths[spelled])] = np.concatenate(letters)
        return np.split(ids.astype(np.int32), ends)[:-1]

    def encode(self, text: str, place: int = 0) -> list[int]:
        return self.encode_all([text], [place])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        decoded = self.decoded
        return b"".join([decoded[i] for i in ids]).decode("utf-8", "replace")[1:]


@cache
def segmenter_of(path: str, dropout: float, seed: int) -> Segmenter:
    """One segmenter for all tasks that a Python worker runs."""
    with open(path, "rb") as file:
        return Segmenter(file.read(), dropout, seed)


def segment(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_tokens, ids, lossless).

    lossless says that the ids decode to the text. Null and empty texts have no
    ids. The same seed gives the same ids on any cluster. The model file is sent
    to the tasks; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import SparkFiles

        segmenter = segmenter_of(SparkFiles.get(name), dropout, seed)
        for frame in slices(batches):
            texts = [t or "" for t in frame["text"]]
            ids = segmenter.encode_all(texts, [0 if d is None or d != d else int(d) for d in frame["doc_id"]])
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "n_tokens": [len(x) for x in ids], "ids": ids,
                                "lossless": [segmenter.decode(x.tolist()) == t for x, t in zip(ids, texts)]})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, n_tokens long, ids array<int>, lossless boolean")
