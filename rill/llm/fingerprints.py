"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches
of paragraph hashes. The difference of two sketches is peeled to recover the
paragraphs that only one version has. A stored fingerprint is large enough to be
peeled by itself, so any two can be compared, whatever the sizes of their texts."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.common import AFTER, OWN, mix, neighbour_blocks, slices, span_hashes

CELLS = 12
GROWTH = 4
HASHES = 3
PART_WORDS = 8  # about as many words make a paragraph of a long line
GAP = b"\n\n\n"  # between texts, so that none decides where its successor is cut
CELL = [("count", "<u2"), ("total", "<u8"), ("check", "<u4")]
VERSIONS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def check_of(digest: np.ndarray) -> np.ndarray:
    """A second hash of each digest, to tell lone digests from sums. Sums of it are kept modulo 2**32."""
    return mix(digest ^ np.uint64(0xA5A5A5A55A5A5A5A))


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(owner, digest) of the distinct paragraphs of each text, sorted.

    A paragraph is a line or, so that edits stay local in long lines, a part of
    it: every eighth space or so ends a part, chosen by the three bytes before it.
    """
    parts = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(GAP + GAP.join(parts) + GAP, np.uint8)
    before = mix(data[:-3].astype(np.uint64) << np.uint64(16) | data[1:-2].astype(np.uint64) << np.uint64(8) | data[2:-1])
    end = np.append([False, False, True], (data[3:] == 10) | (data[3:] == 32) & (before % np.uint64(PART_WORDS) == 0))
    cuts = np.flatnonzero(end)
    starts, ends = cuts[:-1] + 1, cuts[1:]
    starts, ends = starts[ends > starts], ends[ends > starts]
    owner = np.searchsorted(np.cumsum([len(GAP)] + [len(p) + len(GAP) for p in parts]), starts, "right") - 1
    digest = span_hashes(data, starts, ends)
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))[:len(owner)]
    return owner[new], digest[new]


def cells_of(row: np.ndarray, digest: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each digest, one in each third of its row's sketch."""
    third = cells // HASHES
    return np.concatenate([row * cells + i * third + (mix(digest + np.uint64(i + 1)) % np.uint64(third)).astype(np.int64)
                           for i in range(HASHES)])


def sketch(row: np.ndarray, digest: np.ndarray, rows: int, cells: int) -> np.ndarray:
    """Sketches as (count, sum of digests, sum of check hashes) by cell; all sums wrap around."""
    out = np.zeros((3, rows * cells), np.uint64)
    at = cells_of(row, digest, cells)
    for total, value in zip(out, (np.ones(len(digest), np.uint64), digest, check_of(digest))):
        np.add.at(total, at, np.tile(value, HASHES))
    return out


def peel(difference: np.ndarray, rows: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recover digests from subtracted sketches: (row, digest, +1 or -1), and which rows came out whole."""
    count, total, check = difference.copy()
    one, minus = np.uint64(1), np.uint64(2**64 - 1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    at = np.arange(rows * cells)
    while len(at):
        at = at[(count[at] == one) | (count[at] == minus)]
        sign = count[at]
        digest = total[at] * sign
        pure = (check[at] * sign).astype(np.uint32) == check_of(digest).astype(np.uint32)
        row, digest, sign = at[pure] // cells, digest[pure], sign[pure]
        order = np.lexsort((digest, row))
        row, digest, sign = row[order], digest[order], sign[order]
        new = np.append(True, (row[1:] != row[:-1]) | (digest[1:] != digest[:-1]))[:len(row)]
        row, digest, sign = row[new], digest[new], sign[new]
        found.append((row, digest, sign))
        at = cells_of(row, digest, cells)
        for values, value in ((count, sign), (total, digest * sign), (check, check_of(digest) * sign)):
            np.subtract.at(values, at, np.tile(value, HASHES))
        at = np.unique(at)
    row, digest, sign = (np.concatenate(x) for x in zip(*found))
    whole = ~(count | total | check.astype(np.uint32)).reshape(rows, cells).any(axis=1)
    return row, digest, sign.view(np.int64), whole


def likeness(digests: tuple[np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray, texts: int) -> np.ndarray:
    """Shared over all paragraphs for pairs of texts, from peeled differences.

    Pairs whose difference does not come out whole are tried again with larger sketches.
    """
    owner, digest = digests
    first = np.searchsorted(owner, np.arange(texts + 1))
    sizes = np.diff(first)
    only = np.zeros((2, len(left)))
    todo, cells = np.arange(len(left)), CELLS
    while len(todo):
        difference = 0
        for side, sign in ((left[todo], np.uint64(1)), (right[todo], np.uint64(2**64 - 1))):
            n = sizes[side]
            index = np.repeat(first[side] - np.cumsum(n) + n, n) + np.arange(n.sum())
            difference = difference + sign * sketch(np.repeat(np.arange(len(todo)), n), digest[index], len(todo), cells)
        row, _, sign, whole = peel(difference, len(todo), cells)
        for k, want in enumerate((1, -1)):
            only[k, todo] = np.bincount(row[sign == want], minlength=len(todo))
        todo = todo[~whole]
        cells *= GROWTH
    shared = sizes[left] - only[0]
    union = sizes[left] + only[1]
    return np.where(union > 0, shared / np.maximum(union, 1), 1.0)


def printed(digests: tuple[np.ndarray, np.ndarray], texts: int) -> list[str]:
    """The fingerprint of each text: the smallest sketch, at least half as large again
    as its paragraphs, that peels to all of them. Sizes double from ``CELLS`` cells on.

    A cell has a 16-bit count, a sum of digests and a 32-bit sum of checks; the
    text is in base 64.
    """
    owner, digest = digests
    sizes = np.bincount(owner, minlength=texts)
    level = np.ceil(np.log2(np.maximum(1.5 * sizes / CELLS, 1))).astype(np.int64)
    out = [""] * texts
    while (level >= 0).any():
        cells = CELLS << int(level[level >= 0].min())
        rows = np.flatnonzero(CELLS << np.maximum(level, 0) == cells)
        rows = rows[level[rows] >= 0]
        place = np.full(texts, -1)
        place[rows] = np.arange(len(rows))
        here = place[owner] >= 0
        sketches = sketch(place[owner[here]], digest[here], len(rows), cells)
        whole = peel(sketches, len(rows), cells)[3]
        stored = np.empty(len(rows) * cells, CELL)
        for name, values in zip(stored.dtype.names, sketches):
            stored[name] = values
        for i, row, done in zip(rows, stored.reshape(-1, cells), whole):
            out[i] = base64.b64encode(row.tobytes()).decode() if done else ""
        level[rows] = np.where(whole, -1, level[rows] + 1)
    return out


def recovered(fingerprints: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(owner, digest) of the paragraphs that fingerprints hold, sorted."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for i, fingerprint in enumerate(fingerprints):
        cells = np.frombuffer(base64.b64decode(fingerprint), CELL)
        digest = peel(np.stack([cells[name].astype(np.uint64) for name in cells.dtype.names]), 1, len(cells))[1]
        found.append((np.full(len(digest), i), np.sort(digest)))
    owner, digest = (np.concatenate(x) for x in zip(*found))
    return owner, digest


def alike(one: list[str], other: list[str]) -> np.ndarray:
    """Likeness (0 to 1) of the texts behind pairs of stored fingerprints."""
    n = len(one)
    return likeness(recovered([*one, *other]), np.arange(n), np.arange(n) + n, 2 * n)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare.

    The next document is the one with the next smaller doc_id; after the last
    comes the first. The edited version has the last third of a text's characters
    replaced by as many from the start of the next text (or by all of it). Returns
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next); ``alike`` finds the same from the fingerprints alone. Null texts count as empty; two empty texts are alike (1). Rows with
    the same or no doc_id follow each other in any order. No rows give no rows.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in slices(batches, limit=1_000_000):
            frame = frame if last is None else pd.concat([last, frame])
            last = frame.iloc[-1:]
            block, place = frame["block"].to_numpy(), frame["place"].to_numpy()
            pairs = np.flatnonzero((place[:-1] == OWN) & (block[1:] == block[:-1]))
            if not len(pairs):
                continue
            texts = list(frame["text"])
            edited = []
            for i in pairs:
                third = len(texts[i]) // 3
                edited.append(texts[i][:len(texts[i]) - third] + texts[i + 1][:third])
            both = texts + edited
            digests = paragraph_digests(both)
            base = printed(digests, len(both))
            new = np.arange(len(texts), len(both))
            near = likeness(digests, np.tile(pairs, 2), np.concatenate([new, pairs + 1]), len(both))
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].to_numpy()[pairs], "n_chars": [len(texts[i]) for i in pairs],
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                "fingerprint": [base[i] for i in pairs], "edited_fingerprint": base[len(texts):],
                "near_edited": near[:len(pairs)], "near_next": near[len(pairs):]})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt = neighbour_blocks(rows, F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1)))
    return dealt.where(F.col("place").isin(OWN, AFTER)).select("doc_id", "text", "block", "place").mapInPandas(compare, VERSIONS)
