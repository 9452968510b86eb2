"""Delivery to a store outside the job's own tables, from the workers and exactly once."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators.ranking import partition_and_sort


class FolderStore:
    """A folder that takes whole parts. A part is written under a name of its own
    attempt, which readers skip, and gets its final name in one step at the end. So
    a failed attempt leaves nothing to read, and a repeated one replaces its part."""

    def __init__(self, path: str):
        self.path = path

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self.path.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.path[len("file:"):].lstrip("/")
        return fs.FileSystem.from_uri(self.path)

    def part_names(self) -> list[str]:
        files, folder = self._open()
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return sorted(f.base_name for f in found if f.base_name.startswith("part-"))

    def put(self, name: str, batches: Iterator[pa.RecordBatch]) -> int:
        """Store the rows of ``batches`` (at least one) as part ``name``; returns their number."""
        files, folder = self._open()
        files.create_dir(folder)
        attempt = posixpath.join(folder, f"_attempt-{uuid.uuid4().hex}")
        first, rows = next(batches), 0
        with files.open_output_stream(attempt) as sink, pq.ParquetWriter(sink, first.schema) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
                rows += batch.num_rows
        files.move(attempt, posixpath.join(folder, name))
        return rows


def deliver_once(df: DataFrame, store: FolderStore, key: str, parts: int) -> int:
    """Send ``df`` to ``store`` in up to ``parts`` parts; returns the number of rows sent.

    A row's part follows from its ``key`` alone, so every attempt at a part sends the
    same rows. A failed delivery can simply be repeated with the same number of
    parts; another number is refused, since its parts would not replace the old ones.
    """
    ending = f"-of-{parts:06d}.parquet"
    if other := [name for name in store.part_names() if not name.endswith(ending)]:
        raise ValueError(f"{store.path} was filled in another number of parts: {other[0]}")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if b.num_rows)
        first = next(filled, None)
        if first is None:
            return
        part = first["part"][0].as_py()
        bare = (b.drop_columns("part") for b in chain([first], filled))
        yield pa.RecordBatch.from_pydict({"rows": pa.array([store.put(f"part-{part:06d}{ending}", bare)], pa.int64())})

    dealt = df.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    sent = partition_and_sort(dealt, parts, F.col("part"), key).mapInArrow(send, "rows long")
    return sent.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

