"""Round trips through the file, catalog and JDBC sources and sinks."""

import os

from pyspark.sql import functions as F

from rill.sources import catalog, files


def test_delimited_csv_json_parquet_round_trips(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None)], "id int, name string, score double")
    files.write_parquet(df, f"{tmp_dir}/p")
    files.write_json(df, f"{tmp_dir}/j")
    files.write_text(df, f"{tmp_dir}/t", sep="|")
    assert sorted(files.read_parquet(spark, f"{tmp_dir}/p").collect()) == sorted(df.collect())
    back = files.read_json(spark, f"{tmp_dir}/j", "id int, name string, score double")
    assert sorted(back.collect()) == sorted(df.collect())
    parsed = files.parse_delimited(files.read_text(spark, f"{tmp_dir}/t"), df.schema, sep="|")
    assert sorted(map(tuple, parsed.collect())) == [(1, "a", 1.5), (2, "", None)]
    df.write.option("header", True).csv(f"{tmp_dir}/c")
    csv = files.read_csv(spark, f"{tmp_dir}/c", "id int, name string, score double", header=True)
    assert sorted(csv.collect()) == sorted(df.collect())


def test_merged_schema_and_partition_discovery(spark, tmp_dir):
    spark.range(1, 6).select(F.col("id").alias("value"), (F.col("id") ** 2).cast("long").alias("square")) \
        .write.parquet(f"{tmp_dir}/m/key=1")
    spark.range(6, 11).select(F.col("id").alias("value"), (F.col("id") ** 3).cast("long").alias("cube")) \
        .write.parquet(f"{tmp_dir}/m/key=2")
    merged = files.read_parquet(spark, f"{tmp_dir}/m", merge_schema=True)
    assert sorted(merged.columns) == ["cube", "key", "square", "value"]
    assert merged.count() == 10 and merged.where("square IS NULL").count() == 5


def test_sql_on_file_json_strings_and_inventory(spark, tmp_dir):
    spark.range(3).write.parquet(f"{tmp_dir}/f")
    assert files.sql_on_file(spark, "parquet", f"{tmp_dir}/f", "count(*) AS n").first()["n"] == 3
    js = spark.createDataFrame([('{"name":"x","address":{"city":"c","state":"s"}}',)], "j string")
    rec = files.parse_json_strings(js, "j", "name string, address struct<city string, state string>").first()["record"]
    assert rec["address"]["city"] == "c"
    inv = files.file_inventory(spark, tmp_dir, "*.parquet")
    assert inv.count() >= 1 and set(inv.columns) == {"path", "name", "length", "modified"}


def test_partitioned_write_prunes_partitions(spark, tmp_dir):
    df = spark.createDataFrame([("a", "red"), ("b", "blue"), ("c", "red")], "name string, color string")
    files.write_parquet(df, f"{tmp_dir}/u", partition_by=["color"])
    assert sorted(n for n in os.listdir(f"{tmp_dir}/u") if n.startswith("color=")) == ["color=blue", "color=red"]
    q = spark.read.parquet(f"{tmp_dir}/u").where("color = 'red'")
    assert "PartitionFilters: [isnotnull(color" in q._jdf.queryExecution().executedPlan().toString()
    assert q.count() == 2


def test_catalog_tables_views_and_parameters(spark, tmp_dir):
    catalog.create_database(spark, "rill_case_db", comment="cases", properties={"team": "tests"})
    df = spark.createDataFrame([(i, f"val_{i}") for i in range(1, 101)], "key int, value string")
    t = catalog.save_table(df, "rill_case_db.records", f"{tmp_dir}/records")
    assert t.where("key < 10").count() == 9
    assert catalog.show_tables(spark, "rill_case_db", "rec*").count() == 1
    assert [r[0] for r in catalog.describe(spark, "rill_case_db.records").collect()][:2] == ["key", "value"]
    name = catalog.temp_view(df, "records_view", global_view=True)
    assert spark.newSession().sql(f"SELECT count(*) FROM {name}").first()[0] == 100
    assert catalog.sql(spark, "SELECT count(*) FROM rill_case_db.records WHERE key BETWEEN ? AND ?", [5, 7]).first()[0] == 3
    spark.sql("DROP TABLE IF EXISTS rill_case_db.bucketed")
    files.write_bucketed(df, "rill_case_db.bucketed", 4, ["key"], ["key"], path=f"{tmp_dir}/bucketed")
    assert spark.table("rill_case_db.bucketed").count() == 100
    catalog.external_table(spark, "rill_case_db.ext", f"{tmp_dir}/records")
    assert spark.table("rill_case_db.ext").count() == 100
