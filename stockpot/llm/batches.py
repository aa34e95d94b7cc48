"""Apply NumPy kernels to a text column in size-bounded chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockpot.llm.arrays import counts_to_offsets
from stockpot.operators.rows import add_column_once

# Kernels need roughly 30x their input size in working memory.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text_column: str) -> Column:
    """Prepare kernel input by replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(text_column).cast("string")), lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    The default allows 64 MB of text per batch, and both the JVM and Python hold several copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` that exceed ``chunk_bytes`` by at most the size of their last text.

    Unused Arrow memory is released to the OS after each chunk. Python workers are reused across
    tasks and would otherwise retain their peak allocation.
    """
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(byte_offsets // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def annotate(
    docs: DataFrame,
    text_column: str,
    kernel: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``kernel`` to arrays of texts.

    Only the text column is serialized to Python, and no shuffle is needed.
    """
    limit_arrow_batches(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def apply_kernel(texts: pa.Array) -> pa.Array:
        columns = (
            pa.array(values).cast(f.type) for values, f in zip(kernel(texts), fields)
        )
        return pa.StructArray.from_arrays(list(columns), fields=fields)

    @arrow_udf(output_schema)
    def run_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([apply_kernel(texts[chunk]) for chunk in chunks(texts)])

    result_column = temp_column_name("result")
    annotated = add_column_once(
        docs, result_column, run_in_chunks(sanitize_text(text_column))
    )
    return annotated.withColumns(
        {name: col(result_column)[name] for name in output_schema.names}
    ).drop(result_column)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"
