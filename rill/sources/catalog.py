"""Catalog helpers: databases, tables over files, and versioned publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_table(spark: SparkSession, df: DataFrame, table: str, root: str, partition_by=None) -> str:
    """Write ``df`` to a new version folder under ``root`` and point the
    catalog table ``table`` at it. Earlier versions are left in place (for
    readers still using them and for retention jobs); only the table
    definition is replaced, so a rerun replaces the table's content and
    never appends to it. Returns the version folder."""
    path = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return path


def create_database(spark: SparkSession, name: str, comment: str | None = None, properties: dict | None = None,
                    location: str | None = None) -> None:
    sql = f"CREATE DATABASE IF NOT EXISTS {name}"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if location:
        sql += f" LOCATION '{location}'"
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        sql += f" WITH DBPROPERTIES ({props})"
    spark.sql(sql)


def external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet", schema: str | None = None,
                   options: dict | None = None) -> DataFrame:
    """A catalog table over files that already exist at ``path``; dropping
    the table later leaves the files alone."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    kwargs = dict(options or {})
    if schema:
        from pyspark.sql.types import _parse_datatype_string

        kwargs["schema"] = _parse_datatype_string(schema)
    spark.catalog.createTable(table, path=path, source=fmt, **kwargs)
    return spark.table(table)


def describe(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {table}")


def show_tables(spark: SparkSession, database: str | None = None, pattern: str | None = None) -> DataFrame:
    sql = "SHOW TABLES" + (f" IN {database}" if database else "") + (f" LIKE '{pattern}'" if pattern else "")
    return spark.sql(sql)


def temp_view(df: DataFrame, name: str, global_view: bool = False) -> str:
    """Register ``df`` for SQL; a global view is visible from every session
    of the application as ``global_temp.<name>``."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return f"global_temp.{name}"
    df.createOrReplaceTempView(name)
    return name


def sql(spark: SparkSession, text: str, args=None) -> DataFrame:
    """SQL with bound parameters (``?`` with a list, ``:name`` with a dict);
    values are never spliced into the text."""
    return spark.sql(text, args=args) if args is not None else spark.sql(text)


def save_table(df: DataFrame, table: str, path: str, partition_by=None, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as a catalog table whose files live at ``path``
    (partition values come from the data; partition columns move last)."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    w = df.write.format(fmt).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)
    return spark.table(table)


def load_into(spark: SparkSession, table: str, source: DataFrame, overwrite: bool = False) -> None:
    """Insert rows into an existing table by column position (``LOAD DATA`` /
    ``INSERT [OVERWRITE]``)."""
    source.write.insertInto(table, overwrite=overwrite)


def create_table(spark: SparkSession, table: str, ddl_columns: str, path: str, fmt: str = "parquet",
                 partitioned_by: list[str] | None = None, options: dict | None = None) -> None:
    """``CREATE TABLE ... USING fmt`` at ``path`` from a column DDL string."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {table} ({ddl_columns}) USING {fmt}{opts}{part} LOCATION '{path}'")


def replace_partitions(rows: DataFrame, table: str, root: str, partition: str) -> DataFrame:
    """Store ``rows`` in ``table``, partitioned by the column ``partition``: the partitions
    that ``rows`` holds are replaced whole, all others stay as they are.

    The new files get a folder of their own below ``root``, and then each partition
    points there. Readers find the old partition or the new one, and nothing is deleted.
    The table is made at the first load.
    """
    spark = rows.sparkSession
    path = f"{root.rstrip('/')}/load={uuid.uuid4().hex}"
    rows.write.partitionBy(partition).parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({partition}) LOCATION '{root}/first'")
    for (value,) in rows.select(partition).distinct().collect():
        place = f"PARTITION ({partition} = {value!r})"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {place}")
        spark.sql(f"ALTER TABLE {table} {place} SET LOCATION '{path}/{partition}={value}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def newest_version(spark: SparkSession, table_path: str, schema) -> tuple[DataFrame, int]:
    """The newest finished version of a table kept as folders ``version=<number>``, and
    its number (no rows and 0 if there is none)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version=*/_SUCCESS")) or []
    version = max((int(f.getPath().getParent().getName().split("=")[1]) for f in done), default=0)
    if not version:
        return spark.createDataFrame([], schema), 0
    return spark.read.schema(schema).parquet(f"{table_path}/version={version}"), version
