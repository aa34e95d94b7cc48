"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are not stored on executors, so an executor failure loses only its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stockpot.sources import files

_temp_table_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived_tables", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="stockpot-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage and avoid recomputation."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, prefix: str = "table") -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    Unlike :func:`materialize`, this gives Spark accurate size statistics, so joins broadcast
    the table if it is under the session's broadcast threshold and shuffle it otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    if (temp_paths := _temp_table_paths.get()) is not None:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize_table` within this context.

    This prevents a streaming job from filling the checkpoint directory.
    """
    temp_paths: list[str] = []
    token = _temp_table_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
