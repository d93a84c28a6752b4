"""Table sinks: overwrite by layer and name, and compact exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketry.session import run_path, warehouse_path


def table_name(layer: str | None, name: str) -> str:
    """``layer.name`` (a database per layer), or ``name`` alone."""
    return f"{layer}.{name}" if layer else name


def table_location(spark: SparkSession, layer: str | None, name: str) -> str:
    """Folder of a layer's table below the warehouse: ``{warehouse}/{layer}.db/{name}``."""
    return warehouse_path(spark, f"{layer}.db", name) if layer else warehouse_path(spark, name)


def table_version(spark: SparkSession, layer: str | None, name: str, prop: str | None = None) -> str | None:
    """The folder that the catalog's table points at, or its property ``prop``; None without one."""
    full = table_name(layer, name)
    if not spark.catalog.tableExists(full):
        return None
    if prop:
        found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
        return found.get(prop)
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()
    return next(row["data_type"] for row in details if row["col_name"] == "Location")


def register_table(spark: SparkSession, layer: str | None, name: str, location: str,
                   partition_by: Sequence[str] = ()) -> str:
    """Make the Parquet folder ``location`` known to the catalog as ``layer.name``.

    A table with the same columns is pointed at the new folder in one step. One with others,
    or with partitions, is entered anew; its files stay. A table whose files
    belong to the catalog is never replaced.
    """
    if layer:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    full = table_name(layer, name)
    if spark.catalog.tableExists(full):
        same = spark.table(full).schema.jsonValue() == spark.read.parquet(location).schema.jsonValue()
        parted = any(column.isPartition for column in spark.catalog.listColumns(full))
        if not same or partition_by or parted:
            if spark.catalog.getTable(full).tableType != "EXTERNAL":
                raise ValueError(f"{full} keeps its own files; remove it first to replace it")
            spark.sql(f"DROP TABLE IF EXISTS {full}")
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
    # Another job may have entered the table in the meantime.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(full)
    else:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {full}")
    return full


def save_table(df: DataFrame, name: str, layer: str | None = None,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a layer's table and return a scan of what was written.

    Every run writes a folder of its own below the table's place in the
    warehouse and then points the catalog's table at it. Jobs that write one
    table at the same time don't disturb each other (the last one stays), and
    a DataFrame of an earlier version still reads its own rows. Folders of
    earlier runs stay until somebody removes them.
    """
    spark = df.sparkSession
    location = run_path(spark, f"{layer}.db", name) if layer else run_path(spark, name)
    df.write.partitionBy(*partition_by).parquet(location)
    register_table(spark, layer, name, location, partition_by)
    return spark.read.parquet(location)


def save_compact(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int = 10_000_000) -> int:
    """Write the chosen columns to the new folder ``path`` in few files, and check that
    the rows read back are as many as were given. Returns their number."""
    rows = df.count()
    df.select(*columns).coalesce(-(-rows // rows_per_file) or 1).write.parquet(path)
    found = df.sparkSession.read.parquet(path).count()
    if found != rows:
        raise RuntimeError(f"{path} holds {found} rows instead of {rows}")
    return found
