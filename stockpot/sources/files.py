"""File utilities for the storage layer that work on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``OSError`` if ``target`` exists or the rename fails."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory, renaming it to ``path`` only if the block succeeds."""
    staging_dir = f"{posixpath.dirname(path)}/_writing-{uuid.uuid4().hex}"
    yield staging_dir
    rename(spark, staging_dir, path)


def write_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet unless ``path`` exists, and return whether it was written."""
    if exists(df.sparkSession, path):
        return False
    with new_folder(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir)
    return True


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
