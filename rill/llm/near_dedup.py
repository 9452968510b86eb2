"""Near-duplicate groups by SuperMinHash: signatures from correlated permutation
ranks, banding, verification on full shingle sets, and grouping by union-find."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.common import LOWER, mix, slices, stored, word_hashes

ROWS_PER_BAND = 4
SLOTS = 96  # the first ones serve the bands, all of them the comparison of sketches
MISSED = 1e-5
PAIRS_PER_MEMBER = 4
DIFFERENCE_WORDS = 32  # of 64 bits
NIBBLES = 16  # slots whose last four bits share a 64-bit number
SKETCHES = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text: runs of ``width`` words, after
    lower-casing A to Z. A text with fewer words is one shingle; one without words has none."""
    words, first = word_hashes([(t or "").encode().translate(LOWER) for t in texts])
    sets = []
    if len(words) >= width:
        runs = words[:len(words) - width + 1].copy()
        for i in range(1, width):
            runs = mix(runs * np.uint64(0xD1342543DE82EF95) + words[i:len(words) - width + 1 + i])
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for word in words[a:b]:
                whole = mix(whole * np.uint64(0xD1342543DE82EF95) + word)
            sets.append(whole)
    return sets


def superminhash(sets: list[np.ndarray], m: int) -> np.ndarray:
    """SuperMinHash signatures, ``m`` values per set.

    Each element goes through its own random permutation of the slots; at step j
    it offers j plus a random fraction to one slot. A set is done as soon as all
    its slots hold less than the next step could offer. Empty sets keep infinity.
    """
    sizes = np.array([len(s) for s in sets])
    item = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    best = np.full((len(sets), m), np.inf)
    order = None
    for j in range(m):
        if not len(item):
            break
        draw = mix(item + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        offer = j + (draw >> np.uint64(11)) * 2.0**-53
        pick = j + (mix(draw) % np.uint64(m - j)).astype(np.int64)
        slot = pick if order is None else order[np.arange(len(item)), pick]
        np.minimum.at(best.reshape(-1), owner * m + slot, offer)
        alive = (best.max(axis=1) >= j + 1)[owner]
        item, owner, pick, slot = item[alive], owner[alive], pick[alive], slot[alive]
        if order is None:
            order = np.tile(np.arange(m, dtype=np.uint8), (len(item), 1))
        else:
            order = order[alive]
        order[np.arange(len(item)), pick] = order[:, j]
        order[:, j] = slot
    return best


def sketches(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """Per document: set size, a digest of the whole set, band keys and a short signature."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(batches):
            sets = shingle_sets(list(frame["text"]), width)
            slots = mix(superminhash(sets, SLOTS).view(np.uint64))
            keys = np.zeros((len(sets), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for i in range(ROWS_PER_BAND):
                keys = mix(keys * np.uint64(0xD1342543DE82EF95) + slots[:, i:bands * ROWS_PER_BAND:ROWS_PER_BAND])
            short = np.zeros((len(sets), SLOTS // NIBBLES), np.uint64)
            for i in range(SLOTS):
                short[:, i // NIBBLES] |= (slots[:, i] & np.uint64(15)) << np.uint64(4 * (i % NIBBLES))
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                "set_key": [np.array([s.sum(), mix(s).sum(), len(s)], np.uint64).tobytes() for s in sets],
                "bands": list(keys.view(np.int64)), "sketch": list(short.view(np.int64))})

    return docs.select("doc_id", "text").mapInPandas(sketch, SKETCHES)


def alike(a: Column, b: Column, likeness: float) -> Column:
    """Whether two sketches agree in as many slots as sets of this likeness do, give or take five standard deviations."""
    equal = F.lit(0)
    for i in range(SLOTS // NIBBLES):
        x = a[i].bitwiseXOR(b[i])
        for shift in (1, 2):
            x = x.bitwiseOR(F.shiftright(x, shift))
        equal += F.bit_count(F.bitwise_not(x).bitwiseAND(F.lit(0x1111111111111111)))
    share = likeness + (1 - likeness) / 16
    return equal >= SLOTS * share - 5 * math.sqrt(SLOTS * share * (1 - share))


def compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Whether the full shingle sets of each (a, b) are similar enough, and in what they
    differ: the number of shingles that only one of them has (``apart``), a bit map of
    these, and how many of them share a bit with another (``hidden``)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(batches, "text_b", 500_000):
            one, number = np.unique(frame["a"].to_numpy(), return_index=True)
            left = dict(zip(one, shingle_sets(list(frame["text_a"].iloc[number]), width)))
            right = shingle_sets(list(frame["text_b"]), width)
            found = []
            for a, b, y in zip(frame["a"], frame["b"], right):
                x = left[a]
                only = np.setxor1d(x, y, assume_unique=True)
                bits = np.zeros(64 * DIFFERENCE_WORDS, np.uint8)
                bits[mix(only) % np.uint64(len(bits))] = 1
                same = (len(x) + len(y) - len(only)) // 2
                found.append((a, b, 100 * same >= percent * (same + len(only)), len(only), np.packbits(bits).view(np.int64), len(only) - int(bits.sum())))
            yield pd.DataFrame(found, columns=["a", "b", "linked", "apart", "bits", "hidden"])

    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(
        compare, "a long, b long, linked boolean, apart long, bits array<long>, hidden long")


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether two members of a bucket can be similar enough, by what sets each apart from
    the bucket's hub. They differ in all these shingles but those that both sets
    of differences have, and their bit maps show how many these are at most."""
    common = F.least(f"{one}.hidden", f"{other}.hidden")
    for i in range(DIFFERENCE_WORDS):
        common += F.bit_count(F.col(f"{one}.bits_{i}").bitwiseAND(F.col(f"{other}.bits_{i}")))
    apart = F.col(f"{one}.apart") + F.col(f"{other}.apart") - 2 * common
    return apart * (100 + percent) <= (F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")) * (100 - percent)


def components(links: DataFrame) -> DataFrame:
    """(linked, root): the smallest node that each linked node can reach.

    Union-find inside each task thins its links to one per node, and again when these
    have met by node: a node can have links in all tasks. Then nodes pass the least
    neighbour on (alternating large and small stars) until each hangs on its root.
    Links (a, b) may repeat, and may join a node to itself.
    """
    def forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for frame in batches:
            for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        yield pd.DataFrame([(x, root(x)) for x in parent], columns=["a", "b"], dtype="int64")

    thinned = links.select("a", "b").mapInPandas(forest, "a long, b long")
    edges = stored(thinned.repartition("a").mapInPandas(forest, "a long, b long"), "components")
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            down.select("a", F.col("least").alias("b"))).distinct()
        edges = stored(small, "components")
        # Done when every node has one link, and all links end in a root.
        ends = edges.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        roots = ends.where("a = b").select(F.col("a").alias("b"))
        if ends.where("n > 1").isEmpty() and ends.join(roots, "b", "left_anti").isEmpty():
            return edges.select(F.col("a").alias("linked"), F.col("b").alias("root"))


def with_differences(members: DataFrame, hubs: DataFrame, compared_pairs: DataFrame) -> DataFrame:
    """Bucket members with what sets them apart from their bucket's hub, which each was compared with."""
    pairs = members.join(hubs, "bucket").withColumns({"a": F.least("node", "hub"), "b": F.greatest("node", "hub")})
    # Only the hub itself was not compared. It differs in nothing.
    known = pairs.join(compared_pairs, ["a", "b"], "left")
    return known.select(*members.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("apart", "hidden")),
                        *(F.coalesce(F.col("bits")[i], F.lit(0)).alias(f"bits_{i}") for i in range(DIFFERENCE_WORDS)))


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_shingles, component_id, kept).

    Documents are linked when 100 * shared shingles >= percent * all shingles of
    the two. A component's id is its smallest doc_id, and that document is kept.
    Documents without words or text are linked with nothing. Columns other than
    doc_id and text are ignored; an empty table gives no rows.

    Equal sets are merged first. While there are far more pairs to try than bucket
    members, and while it helps, each member is tried against one hub of its bucket
    only; what is linked then counts as one. All pairs of a bucket that are still apart at
    the end are tried, first by their differences from the hub, or by their sketches if no
    hubs were needed. So texts are compared in full about as often as there are members and
    links. Components lose no link but those that banding misses (at most 1 in 100,000).
    """
    likeness = percent / 100
    bands = math.ceil(math.log(MISSED) / math.log(1 - likeness**ROWS_PER_BAND))
    docs = docs.select("doc_id", "text")
    found = stored(sketches(docs, width, bands), "sketches")
    same = found.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    same = stored(same, "shingle-sets")
    members = same.select(F.explode("bands").alias("bucket"), "node", "n_shingles", "sketch")
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")
    nodes = members.select("node").distinct()
    texts = stored(docs.join(nodes, docs["doc_id"] == nodes["node"], "left_semi"), "candidate-texts")

    labels = nodes.withColumn("root", F.col("node"))
    links, hubs, size, turn, before, last = None, None, members.count(), 0, math.inf, False
    while not last:
        labelled = stored(members.join(labels, "node"), "labelled")
        per_root = labelled.groupBy("bucket", "root").count().groupBy("bucket").agg(
            F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("within"), F.count("*").alias("roots"))
        apart = per_root.where("roots > 1")
        left = apart.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()[0] or 0
        last = left <= PAIRS_PER_MEMBER * size or left > before / 2
        before = left
        labelled = labelled.join(apart.select("bucket"), "bucket", "left_semi")
        if last:
            if hubs:
                labelled = stored(with_differences(labelled, *hubs), "differences")
            other = labelled
        else:
            other = labelled.groupBy("bucket").agg(
                F.min_by(F.struct("node", "root", "sketch"), F.xxhash64("node", "bucket", F.lit(turn))).alias("hub")).select("bucket", "hub.*")
            other = stored(other, "hubs")
        one, two = labelled.alias("one"), other.alias("two")
        if last:
            tried = (F.col("one.root") != F.col("two.root")) & (F.col("one.node") < F.col("two.node"))
            tried &= may_link("one", "two", percent) if hubs else alike(F.col("one.sketch"), F.col("two.sketch"), likeness)
        else:
            tried = F.col("one.node") != F.col("two.node")
        pairs = one.join(two, (F.col("one.bucket") == F.col("two.bucket")) & tried)
        pairs = pairs.select(F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")).distinct()
        found_pairs = stored(compared(pairs, texts, width, percent), "compared")
        new = found_pairs.where("linked").select("a", "b")
        if not last:
            hubs = other.select("bucket", F.col("node").alias("hub")), found_pairs
        turn += 1
        if not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            labels = stored(nodes.join(components(links), nodes["node"] == F.col("linked"), "left").select(
                "node", F.coalesce("root", "node").alias("root")), "labels")
    groups = same.join(labels, "node", "left").select("set_key", F.coalesce("root", "node").alias("root"))
    return found.join(groups.withColumn("full", F.lit(True)), "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("root", "doc_id")).alias("kept"))
