"""Custom keyed state with ``applyInPandasWithState``.

Each key's rows of a micro-batch arrive as a stream of pandas chunks; the
functions below fold them chunk by chunk, so a frequent key costs memory in
proportion to the batch's rows of that key (bounded by the micro-batch
size), and only a few numbers per key are kept in the state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ROWS_OUT = 50_000


def in_order(chunks: Iterator[pd.DataFrame], order: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns ``order`` (numbers) of all chunks, and the places of their rows
    when sorted by them. Nothing else of the rows is held."""
    values = [np.concatenate(parts) for parts in zip(*([c[o].to_numpy(copy=True) for o in order] for c in chunks))]
    return values, np.lexsort(values[::-1]) if values else np.zeros(0, np.int64)


def running_counts(occurrences: DataFrame, key: str, order: list[str], seeds: dict | None = None,
                   out: str = "running") -> DataFrame:
    """One output row per input row: the number of rows of its key seen so
    far (plus the key's seed), in ``order`` (numbers) within a batch and in
    arrival order across batches."""
    seeds = dict(seeds or {})
    cols = [key, *order]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in occurrences.select(*cols).schema.fields)
    out_schema = f"{schema}, {out} long"

    def fold(k, chunks: Iterator[pd.DataFrame], state: GroupState):
        base = state.get[0] if state.exists else int(seeds.get(k[0], 0))
        values, places = in_order(chunks, order)
        state.update((base + len(places),))
        for at in range(0, len(places), ROWS_OUT):
            rows = places[at:at + ROWS_OUT]
            running = np.arange(base + at + 1, base + at + len(rows) + 1, dtype="int64")
            yield pd.DataFrame({key: k[0], **{o: v[rows] for o, v in zip(order, values)}, out: running})

    return occurrences.select(*cols).groupBy(key).applyInPandasWithState(
        fold, out_schema, "count long", "append", GroupStateTimeout.NoTimeout)


def session_updates(events: DataFrame, key: str, ts: str, timeout: str = "10 seconds") -> DataFrame:
    """Per key, one update per micro-batch that touches it:
    ``(session_id, duration_ms, num_events, expired=false)``; after
    ``timeout`` of processing-time silence a final row with ``expired=true``
    is emitted and the state dropped. The session start is the earliest event
    of its first micro-batch and never moves back for a late event; the end is the latest event
    time."""
    timeout_ms = int(pd.Timedelta(timeout).total_seconds() * 1000)
    schema = "session_id string, duration_ms long, num_events long, expired boolean"

    def fold(k, chunks: Iterator[pd.DataFrame], state: GroupState):
        if state.hasTimedOut:
            start, end, n = state.get
            state.remove()
            yield pd.DataFrame({"session_id": [k[0]], "duration_ms": [end - start], "num_events": [n],
                                "expired": [True]})
            return
        times = [(int(c["_ms"].min()), int(c["_ms"].max()), len(c)) for c in chunks if len(c)]
        if not times:
            return
        first, last, found = min(t[0] for t in times), max(t[1] for t in times), sum(t[2] for t in times)
        start, end, n = state.get if state.exists else (first, last, 0)
        end, n = max(end, last), n + found
        state.update((start, end, n))
        state.setTimeoutDuration(timeout_ms)
        yield pd.DataFrame({"session_id": [k[0]], "duration_ms": [end - start], "num_events": [n],
                            "expired": [False]})

    prepared = events.select(F.col(key).alias("session_id"), F.unix_millis(F.col(ts)).alias("_ms"))
    return prepared.groupBy("session_id").applyInPandasWithState(
        fold, schema, "start long, end long, n long", "update", GroupStateTimeout.ProcessingTimeTimeout)
