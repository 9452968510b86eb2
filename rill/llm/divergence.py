"""How far the sources of a language differ in the words that they use.

Gustavson's row-wise product over a term-major index: each source looks up its
terms and adds what they contribute to one dense row of sums, a cell for every
other source. Pairs of sources that share a term are never written out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.common import shuffle_partitions, stored

TERMS_HELD = 1_000_000  # per task, before they are handed on
ENTRIES_PER_BLOCK = 1_000_000  # of the index, in one task
SCALE = 1_000_000_000

# A to Z in lower case; every other ASCII character that is no letter separates terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))

SOURCE_DIVERGENCE_SQL = """
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
grps AS (SELECT DISTINCT lang, source FROM docs),
counted AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
own AS (
  SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
  FROM grps JOIN kept USING (lang) LEFT JOIN counted USING (lang, source, term)),
p AS (
  SELECT lang, source, term, n,
         1 + 1000000000 * (n + 1) // (sum(n) OVER g + count(*) OVER g) AS p
  FROM own WINDOW g AS (PARTITION BY lang, source)),
whole AS (
  SELECT lang, term, 1 + 1000000000 * (n + 1) // (sum(n) OVER g + count(*) OVER g) AS q
  FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM own GROUP BY ALL) WINDOW g AS (PARTITION BY lang)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM grps a JOIN grps b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p JOIN whole USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term of a task's texts, by language and source."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def tables() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            # Both counters met their terms in the same order.
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array(n, pa.binary()), "n": pa.array(n.values(), pa.int64()), "docs": pa.array(docs.values(), pa.int64())})
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.encode().translate(_LETTERS).split()
            n, docs = found.setdefault((lang, source), (Counter(), Counter()))
            held -= len(n)
            n.update(words)
            docs.update(list(dict.fromkeys(words)))
            held += len(n)
            if held > TERMS_HELD:
                yield from tables()
                held = 0
    yield from tables()


def term_index(docs: DataFrame, documents: int = 3) -> DataFrame:
    """(lang, term, sources, counts) for terms in at least ``documents`` documents of
    the language: the sources that use the term, and how often. ``docs`` has no nulls."""
    counted = docs.mapInArrow(term_counts, "lang string, source string, term binary, n long, docs long")
    by_source = counted.repartition(shuffle_partitions(docs.sparkSession), "lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # Most terms are rare. They go before any list is made.
    kept = by_source.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term"))).where(F.col("docs") >= documents)
    index = kept.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses")).withColumn("term", F.col("term").cast("string"))
    return index.select("lang", "term", F.col("uses.source").alias("sources"), F.col("uses.n").alias("counts"))


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + SCALE * (n + 1) / total, rounded down, in two steps that stay within 64 bits."""
    whole, rest = np.divmod((n + 1) * 100_000, total)
    return 1 + whole * 10_000 + rest * 10_000 // total


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def add_up_block(index: pa.Table, groups: pa.Table) -> pa.Table:
    """What a block of terms adds to the distance between each two sources of a language.

    Most sources lack most terms. Their distances are first added up as if no two
    sources shared a term, by distinct counts; shared terms are then corrected.
    """
    names = groups["source"].combine_chunks()
    total = groups["n"].to_numpy() + groups["terms"].to_numpy()
    absent = share(np.zeros_like(total), np.maximum(total, 1))
    size, terms = len(names), index.num_rows
    uses, counts = index["sources"].combine_chunks(), index["counts"].combine_chunks()
    peer = pc.index_in(uses.flatten(), value_set=names).to_numpy(zero_copy_only=False).astype(np.int64)
    length = pc.list_value_length(uses).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(length)
    p = share(counts.flatten().to_numpy(), total[peer])
    term = np.repeat(np.arange(terms), length)
    entries = np.bincount(peer, minlength=size)

    # Each source's distinct shares in this block, and how many terms have them.
    order = np.lexsort((p, peer))
    new = np.flatnonzero(np.diff(peer[order], prepend=-1) | np.diff(p[order], prepend=-1))
    owner, level, many = peer[order][new], p[order][new], np.diff(new, append=len(order))
    bounds = np.searchsorted(owner, np.arange(size + 1))
    own_terms = np.split(order, np.cumsum(entries)[:-1])

    sums = np.zeros((size, size), np.int64)
    for i in range(size):
        row = sums[i]
        row += (terms - entries[i] - entries) * distance(absent[i], absent)
        np.add.at(row, owner, many * distance(absent[i], level))
        for j in range(bounds[i], bounds[i + 1]):
            row += many[j] * distance(level[j], absent)
        mine = own_terms[i]
        each = length[term[mine]]
        # All entries of the index under this source's terms.
        at = np.repeat(ends[term[mine]] - np.cumsum(each), each) + np.arange(each.sum())
        here, there, other = np.repeat(p[mine], each), p[at], peer[at]
        np.add.at(row, other, distance(here, there) - distance(here, absent[other])
                  - distance(absent[i], there) + distance(absent[i], absent[other]))
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    return pa.table({"lang": groups["lang"].take(pa.array(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": sums[one, other]})


def source_divergence(docs: DataFrame, documents: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how sources of a language differ.

    Terms are runs of letters (A to Z in lower case) and of characters beyond ASCII, in at
    least ``documents`` documents of the language. Each has a smoothed share p of
    its source's words, in billionths. The distance of two shares is (p - q)^2 / q,
    rounded down. Part ``pair`` adds it up over all terms for every other source;
    part ``term`` lists the ``top`` terms that a source uses more than its language does.

    Null text, language and source count as empty strings, and empty texts still make
    their source appear. Ranks are by value, then item. Other columns are ignored; an
    empty table gives no rows. A task holds one block of terms and all sources of a
    language, which the pairs of sources in the result outgrow anyway.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    index = stored(term_index(docs, documents), "term-index")
    uses = index.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("use")).select(
        "lang", "term", F.col("use.sources").alias("source"), F.col("use.counts").alias("n"))
    per_lang = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)")).alias("lang_n"))
    per_source = uses.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("entries"))
    groups = stored(docs.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").join(per_lang, "lang", "left")
                    .na.fill(0, ["n", "terms", "lang_n", "entries"]), "sources")

    blocks = 1 + (groups.agg(F.sum("entries")).first()[0] or 0) // ENTRIES_PER_BLOCK
    dealt = index.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).groupBy("lang", "block")
    visits = groups.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))).groupBy("lang", "block")
    pairs = dealt.cogroup(visits).applyInArrow(add_up_block, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    def share_of(n: str, total: str) -> str:
        return f"1 + ({n} + 1) * 100000 div {total} * 10000 + ({n} + 1) * 100000 % {total} * 10000 div {total}"

    # Uses of one term lie together in the index, so its count in the language needs no shuffle.
    everywhere = index.select("lang", "term", F.expr("aggregate(counts, 0L, (a, b) -> a + b)").alias("all_n"),
                              F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    shares = everywhere.select("lang", "term", "all_n", F.col("use.sources").alias("source"), F.col("use.counts").alias("own")).join(
        groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), F.expr(share_of("own", "(n + terms)")).alias("p"),
                                           F.expr(share_of("all_n", "(lang_n + terms)")).alias("q"))
    marked = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("rank", rank).select(*columns).unionByName(
        marked.withColumn("rank", rank).where(F.col("rank") <= top).select(*columns))
