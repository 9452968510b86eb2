"""Small inputs with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from rill.operators import cells, ranking
from rill.plans import clicks, logs, streams
from rill.streaming import state
from rill.streaming.sinks import StreamRun, run_batches

MUTATION = "mutation_id long, table_name string, row_key string, family string, qualifier string, ts long, op string, value string"


def put(n, ts, value, family="info", qualifier="age", row="r"):
    return (n, "t", row, family, qualifier, ts, "put", value)


def delete(n, ts, op, family="info", qualifier="age", row="r"):
    return (n, "t", row, family, qualifier, ts, op, None)


def survivors(spark, rows):
    found = cells.surviving_versions(spark.createDataFrame(rows, MUTATION))
    return sorted((r["row_key"], r["family"] or "", r["ts"], r["value"]) for r in found.collect())


def test_later_put_wins_at_equal_version(spark):
    assert survivors(spark, [put(2, 5, "new"), put(1, 5, "old")]) == [("r", "info", 5, "new")]


def test_deletes_cover_versions_whatever_the_log_order(spark):
    rows = [delete(1, 3, "delete_column"), put(2, 2, "a"), put(3, 3, "b"), put(4, 4, "c"), put(5, 5, "d"),
            delete(6, 4, "delete_cell"), put(7, 9, "x", row="s"), delete(8, 9, "delete_row", None, None, "s"), put(9, 10, "y", row="s")]
    assert survivors(spark, rows) == [("r", "info", 5, "d"), ("s", "info", 10, "y")]


def test_deletes_reach_cells_without_a_family(spark):
    rows = [put(1, 5, "a", None), delete(2, 5, "delete_cell", None), put(3, 6, "b", None), put(4, 6, "c")]
    assert survivors(spark, rows) == [("r", "", 6, "b"), ("r", "info", 6, "c")]


def test_excluding_a_column_keeps_cells_without_a_qualifier(spark):
    rows = spark.createDataFrame([("t", "r", "info", "department", 1, "CS"), ("t", "r", "info", None, 1, "x")],
                                 "table_name string, row_key string, family string, qualifier string, ts long, value string")
    out = cells.filter_column_value(rows, "info", "department", F.col("value") == "CS", exclude_tested=True)
    assert [r["value"] for r in out.collect()] == ["x"]


def test_rows_without_a_listed_qualifier_stay(spark):
    rows = spark.createDataFrame([("r", "phone", 1, "5")], "row_key string, qualifier string, ts long, value string")
    assert [tuple(r) for r in cells.to_rows(rows, ["age"]).collect()] == [("r", None)]


def roster_table(spark, folder, lines):
    spark.createDataFrame(lines, "line_id long, batch_no int, line string").write.mode("overwrite").parquet(f"{folder}/roster_lines.parquet")


def test_empty_tables_give_empty_results(spark, tmp_dir):
    spark.createDataFrame([], "view_id long, view_ts timestamp_ntz, line string").write.parquet(f"{tmp_dir}/page_views.parquet")
    spark.createDataFrame([], "line_id long, line string").write.parquet(f"{tmp_dir}/access_log.parquet")
    assert clicks.click_parse(spark, tmp_dir).isEmpty()
    assert logs.log_parse_typed(spark, tmp_dir).isEmpty()
    assert streams.stream_batch_word_count(spark, tmp_dir).isEmpty()


def test_session_starts_at_the_earliest_event_of_its_batch(spark, tmp_dir):
    start = dt.datetime(2026, 3, 1)
    events = spark.range(25_000).select(F.lit("w").alias("word"), (F.lit(start).cast("timestamp") + F.make_dt_interval(
        secs=F.lit(24_999) - F.col("id"))).alias("at")).coalesce(1)
    events.write.parquet(f"{tmp_dir}/events")
    updates = state.session_updates(spark.readStream.schema(events.schema).parquet(f"{tmp_dir}/events"), "word", "at", "2 seconds")
    run = StreamRun(spark, "sessions")
    run_batches(updates, run, "update", until_expired=True)
    rows = spark.read.parquet(run.output).orderBy("batch_id").select("duration_ms", "num_events", "expired").collect()
    assert [tuple(r) for r in rows] == [(24_999_000, 25_000, False), (24_999_000, 25_000, True)]


def test_rows_go_to_the_partition_that_is_asked_for(spark):
    out = ranking.partition_and_sort(spark.range(10), 2, F.col("id"), "id").select("id", F.spark_partition_id().alias("p"))
    assert all(r["id"] % 2 == r["p"] for r in out.collect())
