"""Physical-plan properties the jobs rely on at scale."""


from rill.plans import cells, logs, text


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_runs_as_a_group_limit_on_both_sides_of_the_shuffle(spark, root):
    p = plan(text.top_words_per_channel(spark, root))
    assert p.count("WindowGroupLimit") == 2


def test_range_scan_reaches_the_parquet_reader(spark, root):
    p = plan(cells.cells_scan_range(spark, root))
    assert "GreaterThanOrEqual(row_key,950000100)" in p and "LessThan(row_key,950000200)" in p


def test_term_filter_is_pushed_and_columns_pruned(spark, root):
    p = plan(text.term_line_filter(spark, root))
    assert "StringContains(line,error)" in p
    assert "sender" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_built_in_paths_have_no_python(spark, root):
    for df in (text.word_count(spark, root), logs.log_stats(spark, root), cells.cells_latest(spark, root)):
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_counts_aggregate_partially_before_the_shuffle(spark, root):
    p = plan(logs.log_stats(spark, root))
    assert "partial_count" in p and "partial_sum" in p
