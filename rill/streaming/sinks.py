"""Running streaming queries to completion and reading their results.

Every micro-batch is written by ``foreachBatch`` into its own
``batch_id=<n>`` folder. A batch that is replayed after a failure rewrites
exactly its own folder, so output is neither lost nor repeated; the
checkpoint records which batches are committed, and a restarted query
continues after the last one.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rill.session import scratch_path


class StreamRun:
    """Where one streaming job keeps its checkpoint and its output."""

    def __init__(self, spark: SparkSession, name: str, checkpoint: str | None = None, output: str | None = None):
        base = scratch_path(spark, f"streams/{name}") if checkpoint is None or output is None else None
        self.spark = spark
        self.name = name
        self.checkpoint = checkpoint or f"{base}/checkpoint"
        self.output = output or f"{base}/output"


def run_batches(stream: DataFrame, run: StreamRun, mode: str = "append",
                per_batch: Callable[[DataFrame], DataFrame] | None = None, until_expired: bool = False) -> None:
    """Run ``stream`` until it has processed everything available, writing
    each micro-batch (after the optional ``per_batch`` transform) to its own
    folder under ``run.output``. A failed query raises its error.

    Queries with processing-time state timeouts always ask for another
    batch, so they cannot use an ``availableNow`` trigger. With
    ``until_expired`` they run on a one-second trigger until all data is
    read and all their state has expired, however long that takes.
    """
    out = run.output

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = per_batch(batch) if per_batch else batch
        result.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", run.checkpoint))
    if not until_expired:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="1 second").start()
    try:
        while query.isActive and not _idle(query.lastProgress):
            time.sleep(0.5)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def _idle(progress) -> bool:
    """Whether the last batch found no input and left no state."""
    return progress is not None and progress["numInputRows"] == 0 and all(
        op["numRowsTotal"] == 0 for op in progress["stateOperators"])


def _batches(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    try:
        return spark.read.parquet(run.output)
    except AnalysisException:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))


def read_batches(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    """Everything the query wrote, with the batch that wrote it first; no rows
    when nothing has arrived."""
    b = _batches(spark, run, schema)
    return b.select(F.col("batch_id").cast("long"), *[c for c in b.columns if c != "batch_id"])


def read_all(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    """Everything the query appended, over all batches."""
    return _batches(spark, run, schema).drop("batch_id")


def read_last(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    """The output of the last committed batch: the full result of a
    complete-mode query."""
    b = _batches(spark, run, schema)
    last = b.agg(F.max("batch_id").alias("batch_id"))
    return b.join(last, "batch_id").drop("batch_id")


def read_updates(spark: SparkSession, run: StreamRun, schema, keys) -> DataFrame:
    """The newest row per key over all batches: the current result of an
    update-mode query."""
    b = _batches(spark, run, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return b.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def query_each(view: str, text: str) -> Callable[[DataFrame], DataFrame]:
    """A ``per_batch`` step that runs the SQL ``text`` on each micro-batch alone,
    which it sees as ``view``."""
    def query(batch: DataFrame) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(text)

    return query
