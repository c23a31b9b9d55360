"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.schema import Table


def read_table(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Read ``<base_dir>/<table name>.parquet`` (a file or directory) with the table's declared schema."""
    df = spark.read.schema(table.schema()).parquet(f"{base_dir}/{table.name}.parquet")
    # Spark moves the partition column to the end, so restore the declared column order.
    return df if df.columns == table.columns else df.select(table.columns)


def list_folder(spark: SparkSession, dir_path: str) -> list[str]:
    """List the entry names in a directory (non-recursive), or return an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, dir_path)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def make_folder(spark: SparkSession, dir_path: str) -> None:
    """Create a directory and any missing parents."""
    fs, path = get_fs_and_path(spark, dir_path)
    fs.mkdirs(path)


def write_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    fs, path = get_fs_and_path(spark, file_path)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark has no public API for either."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
