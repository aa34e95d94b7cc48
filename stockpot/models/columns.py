"""Compact feature vectors by dropping columns that no training row uses.

Most hashed word features are empty, but an estimator would still send all of them to the driver on
every iteration. It would also store its coefficients as a sparse vector and scan all of them for
each row it scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class FeatureBlock:
    """A contiguous range of features at offset ``start``, with values scaled by ``weight``.

    ``entries`` is a struct of a row's ascending ``indices`` within the block and their ``values``.
    """

    entries: Column
    start: int = 0
    weight: float = 1.0


@dataclass(frozen=True)
class ActiveFeatures:
    """The sorted indices (``numbers``) of the features in use, bounded by the hash space size.

    Both methods require ``blocks`` to be in ascending order and non-overlapping.
    """

    numbers: np.ndarray

    @classmethod
    def of(cls, train_df: DataFrame, blocks: Sequence[FeatureBlock]) -> ActiveFeatures:
        """Collect the feature indices that have an entry in any row of ``train_df``."""
        block_structs = (
            struct(
                lit(block.start).alias("start"),
                block.entries["indices"].alias("indices"),
            )
            for block in blocks
        )
        active_indices = (
            train_df.select(inline(array(*block_structs)))
            .select("start", explode("indices").alias("index"))
            .selectExpr("start + index")
            .distinct()
        )
        return cls(np.sort(active_indices.toArrow().column(0).to_numpy()))

    def vectors(
        self, df: DataFrame, blocks: Sequence[FeatureBlock], keep_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_columns`` of ``df`` plus a ``features`` vector of the active features.

        Blocks are reindexed and scaled per Arrow batch, since Spark would interpret a lambda for
        every entry.
        """
        active_indices = self.numbers
        vector_type = to_arrow_type(VectorUDT.sqlType())
        layout = {
            f"block_{n}": (block.start, block.weight) for n, block in enumerate(blocks)
        }

        def reindex(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index_map = np.full(active_indices.max(initial=0) + 2, -1, np.int32)
            index_map[active_indices] = np.arange(len(active_indices))

            def select_active(
                entries: pa.StructArray, start: int, weight: float
            ) -> tuple:
                indices = entries.field("indices")
                values = entries.field("values").flatten()
                new_indices = index_map.take(
                    indices.flatten().to_numpy() + start, mode="clip"
                )
                row_ids = indices.value_parent_indices().to_numpy()
                is_active = new_indices >= 0
                return (
                    row_ids[is_active],
                    new_indices[is_active],
                    values.to_numpy()[is_active] * weight,
                )

            for batch in batches:
                active_entries = (
                    select_active(batch[name], *params)
                    for name, params in layout.items()
                )
                row_ids, new_indices, values = map(np.concatenate, zip(*active_entries))
                order = row_ids.argsort(kind="stable")
                offsets = (
                    row_ids[order]
                    .searchsorted(np.arange(len(batch) + 1))
                    .astype(np.int32)
                )
                field_arrays = (
                    np.zeros(len(batch), np.int8),
                    np.full(len(batch), len(active_indices), np.int32),
                    pa.ListArray.from_arrays(offsets, new_indices[order]),
                    pa.ListArray.from_arrays(offsets, values[order]),
                )
                sparse_vectors = pa.StructArray.from_arrays(
                    field_arrays, [field.name for field in vector_type]
                )
                columns = [
                    *batch.select(keep_columns).columns,
                    sparse_vectors.cast(vector_type),
                ]
                yield pa.record_batch(columns, [*keep_columns, "features"])

        schema = StructType(
            [*df.select(*keep_columns).schema, StructField("features", VectorUDT())]
        )
        entries = (block.entries.alias(name) for name, block in zip(layout, blocks))
        return df.select(*keep_columns, *entries).mapInArrow(reindex, schema)
