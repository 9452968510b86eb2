"""Streams resume from their checkpoint: after a stop and new input files,
the final result equals the batch answer, with nothing lost or repeated."""

import os
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rill.plans import streams
from rill.plans.text import word_count
from rill.streaming import state
from tests.conftest import data_root


def stage_parts(src_root: str, name: str, dest_root: str, parts: int, sort_col: str):
    """Split a table into ``parts`` files (by ``sort_col`` order) and return
    a function that adds the next file to ``dest_root/<name>.parquet/``."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by(sort_col)
    size = -(-table.num_rows // parts)
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    state = {"next": 0}

    def add():
        i = state["next"]
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        state["next"] += 1

    return add


def test_running_total_survives_restart(spark, tmp_dir):
    src = data_root("sf0.01")
    stage = os.path.join(tmp_dir, "stage")
    add = stage_parts(src, "text_lines", stage, 3, "line_id")
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    add(), add()
    first = streams.stream_running_word_total(spark, stage, checkpoint=ckpt, output=out)
    partial = {r["word"]: r["total"] for r in first.collect()}
    add()
    final = streams.stream_running_word_total(spark, stage, checkpoint=ckpt, output=out)
    got = {r["word"]: r["total"] for r in final.collect()}
    expected = {r["word"]: r["count"] for r in word_count(spark, src).collect()}
    assert got == expected
    assert sum(partial.values()) < sum(expected.values())
    batches = {r[0] for r in spark.read.parquet(out).select("batch_id").distinct().collect()}
    assert len(batches) == 2


def test_topic_word_count_counts_each_offset_once_across_restart(spark, tmp_dir):
    src = data_root("sf0.01")
    stage = os.path.join(tmp_dir, "stage")
    add = stage_parts(src, "topic_records", stage, 2, "offset")
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    add()
    streams.kafka_word_count(spark, stage, checkpoint=ckpt, output=out)
    add()
    final = streams.kafka_word_count(spark, stage, checkpoint=ckpt, output=out)
    once = streams.kafka_word_count(spark, src)
    assert sorted(final.collect()) == sorted(once.collect())


def test_batch_word_counts_do_not_carry_over(spark, tmp_dir):
    src = data_root("sf0.01")
    stage = os.path.join(tmp_dir, "stage")
    add = stage_parts(src, "text_lines", stage, 3, "line_id")
    add(), add(), add()
    per_batch = streams.stream_batch_word_count(spark, stage, max_files=1)
    assert per_batch.select("batch_id").distinct().count() == 3
    summed = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    expected = word_count(spark, src)
    assert sorted(summed.collect()) == sorted(expected.select("word", "count").collect())


def test_window_texts_keep_each_token_once_and_survive_a_restart(spark, tmp_dir, monkeypatch):
    # Made-up chat lines: without a time or text, with equal ids and times, and late ones in the second file.
    start = pd.Timestamp("2026-03-01 10:00")
    lines = [(1, 0, "a  b"), (2, 299, "C"), (2, 300, "d e"), (3, 300, ""), (4, 300, None), (5, None, "lost"), (7, 901, "f"), (6, 901, "g")]
    late = [(9, 10, "late"), (2, 299, "C"), (8, 2000, " ")]
    os.makedirs(f"{tmp_dir}/text_lines.parquet")
    plans = []
    run_batches = streams.run_batches
    monkeypatch.setattr(streams, "run_batches", lambda stream, *a, **b: plans.append(
        stream._jdf.queryExecution().analyzed().toString()) or run_batches(stream, *a, **b))
    for i, part in enumerate((lines, late)):
        frame = pd.DataFrame({"line_id": [x[0] for x in part], "sent_ts": [start + pd.Timedelta(seconds=x[1]) if x[1] is not None else None for x in part],
                              "sender": "s", "channel": "c", "line": [x[2] for x in part]})
        frame.astype({"sent_ts": "datetime64[us]"}).to_parquet(f"{tmp_dir}/text_lines.parquet/{i}.parquet")
        found = streams.stream_window_concat(spark, tmp_dir, f"{tmp_dir}/checkpoint", f"{tmp_dir}/output").collect()
        seen = sorted((x[1], x[0], pos, word) for x in lines + late * i if x[1] is not None and x[2]
                      for pos, word in enumerate(x[2].split()))
        want = {}
        for first in range(-600, 2100, 300):
            words = [word for at, _, _, word in seen if first <= at < first + 900]
            if words:
                want[start + pd.Timedelta(seconds=first)] = (len(words), "-".join(words))
        assert {pd.Timestamp(r["window_start"]): (r["tokens"], r["joined"]) for r in found} == want
    assert len(want) == 6 and not any("Expand" in plan for plan in plans)


def test_session_updates_emit_one_row_per_touched_key(spark, root):
    updates = streams.stream_session_updates(spark, root, timeout="2 seconds")
    rows = updates.collect()
    live = [r for r in rows if not r["expired"]]
    expired = {r["session_id"]: r["num_events"] for r in rows if r["expired"]}
    expected = {r["word"]: r["count"] for r in word_count(spark, root).collect()}
    assert {r["session_id"]: r["num_events"] for r in live} == expected
    assert expired == expected


def test_stream_with_no_input_yet_returns_an_empty_result(spark, tmp_dir):
    stage = os.path.join(tmp_dir, "stage")
    os.makedirs(os.path.join(stage, "text_lines.parquet"))
    out = streams.stream_running_word_total(spark, stage)
    assert out.columns == ["word", "total"] and out.count() == 0


def test_rows_of_a_frequent_word_take_little_memory():
    lines = np.random.default_rng(5).permutation(1_000_000)
    chunks = (pd.DataFrame({"word": "the", "line_id": lines[i:i + 10_000], "position": np.int32(1)}) for i in range(0, len(lines), 10_000))
    tracemalloc.start()
    (found, _), places = state.in_order(chunks, ["line_id", "position"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found[places] == np.arange(len(lines))).all()
    assert peak < 50 * len(lines)
