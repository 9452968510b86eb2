"""What several corpus jobs share: intermediate tables, batches, vectorised
word hashing and rows dealt out together with their neighbours."""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.session import scratch_path

ROWS_PER_BATCH = 1000
SPACE = b" \t\n\r\x0b\x0c"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE)] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_POWERS: dict[np.uint64, np.ndarray] = {}


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """An input table; its texts reach Python in batches of bounded size."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def to_bytes(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones and so on, which compress far better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_bytes(arrays: pd.Series, kind: type = np.int64) -> np.ndarray:
    """The values of all ``arrays`` in one."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(a, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for a in arrays]
    return np.concatenate([np.zeros(0, kind), *parts])


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first powers of ``base``, ``n`` or more of them."""
    if len(_POWERS.get(base, ())) < n:
        sequence = np.full(n + n // 4, base, np.uint64)
        sequence[0] = 1
        _POWERS[base] = np.multiply.accumulate(sequence)
    return _POWERS[base]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, wherever the span lies.

    One running sum of byte symbols times powers of an odd base serves all spans;
    the inverse power of a span's start takes its position out again.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOL[data] * powers(BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space) of ``texts``, and
    where each text's words begin, with the total at the end."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    first = np.cumsum([1] + [len(t) + 1 for t in texts])
    return span_hashes(data, starts, ends), np.searchsorted(starts, first)


BEFORE, OWN, AFTER = 0, 1, 2


def neighbour_blocks(df: DataFrame, order: Column) -> DataFrame:
    """Deal rows, sorted by ``order`` (not null, best unique), into blocks of neighbours.

    Adds ``block``, ``place`` and ``sort_key``; each partition holds whole blocks,
    sorted by these. A block has a run of rows (place OWN) and as guests the rows
    next to it (BEFORE, AFTER); the very last and the very first row count as
    neighbours. So each row meets both its neighbours, and is shuffled about once.
    Block edges are keys of a fixed number of rows, taken in hash order.
    """
    count = 4 * shuffle_partitions(df.sparkSession)
    df = df.withColumn("sort_key", order)
    keys = df.select("sort_key")
    sampled = sorted({r[0] for r in keys.orderBy(F.xxhash64("sort_key"), "sort_key").limit(16 * count).collect()})
    cuts = sampled[::16]

    def place(key: pd.Series) -> pd.Series:
        return pd.Series(_block_of(cuts, key))

    edges = keys.groupBy(F.pandas_udf(place, T.IntegerType())("sort_key").alias("block")).agg(
        F.min("sort_key").alias("low"), F.max("sort_key").alias("high")).orderBy("block").collect()
    guest_of: dict = {}
    for one, other in zip(edges, edges[1:] + edges[:1]):
        guest_of.setdefault(other["low"], []).append(3 * one["block"] + AFTER)
        guest_of.setdefault(one["high"], []).append(3 * other["block"] + BEFORE)

    def visits(key: pd.Series) -> pd.Series:
        return pd.Series([[3 * b + OWN, *guest_of.get(k, ())] for k, b in zip(key, _block_of(cuts, key))])

    visit = F.explode(F.pandas_udf(visits, T.ArrayType(T.IntegerType()))("sort_key"))
    dealt = df.withColumn("visit", visit).select(
        *df.columns, F.expr("visit div 3").alias("block"), (F.col("visit") % 3).alias("place"))
    return dealt.repartition(shuffle_partitions(df.sparkSession), "block").sortWithinPartitions("block", "place", "sort_key")


def _block_of(cuts: list, keys: pd.Series) -> np.ndarray:
    return np.fromiter((max(0, bisect.bisect_right(cuts, k) - 1) for k in keys), np.int32, len(keys))


def slices(batches: Iterable[pd.DataFrame], column: str = "text", limit: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut frames so that each holds at most ``limit`` characters, or one row."""
    for frame in batches:
        sizes = frame[column].str.len().fillna(0).to_numpy(np.int64)
        group = np.cumsum(sizes) // limit
        cut = [0, *(np.flatnonzero(np.diff(group)) + 1), len(frame)]
        for a, b in zip(cut[:-1], cut[1:]):
            if b > a:
                yield frame.iloc[a:b]
