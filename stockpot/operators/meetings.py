"""Cogroup the rows of an overlap join on prefixes of shared terms, split into tiles.

A row's terms are in ``<side>_terms``, rarest first. Its prefix, stored in ``path``, is a
subsequence of those terms, and ``<side>_at`` is the position of the prefix's last term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    explode,
    expr,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.functions.fingerprints import fingerprint
from stockpot.scratch import materialize, materialize_table

# Approximate maximum number of rows per side in a tile. Small tiles are batched up to this size.
TILE_ROWS = 4096

# Batches get smaller when rows average more suffix terms than this.
_STEPS_PER_ROW = 16

# Cost of extending one row to a longer prefix, measured in pair comparisons.
PAIRS_PER_STEP = 512

# Extending prefixes adds several stages, so it is only worthwhile if it saves this many pairs.
MIN_CROWDED_PAIRS = 200_000_000

# Long term arrays yield very many prefixes, so cap their length. Remaining skew is only tiled.
MAX_PATH_LENGTH = 4

# Compares the left and right rows of a batch of tiles within a task.
Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]

# Prunes right rows, grouped by the given columns, to those that can still affect the result.
Pruner = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class PrefixCogroup:
    """Left and right rows with prefixes of a given ``length``, cogrouped by the join keys ``on``.

    A prefix is skewed (``crowded``) if comparing its rows costs more than extending them all to
    longer prefixes. A ``closing`` cogroup covers the remaining pairs, which share only the prefix.
    """

    left: DataFrame
    right: DataFrame
    on: list[str]
    length: int = 0
    closing: bool = False

    @classmethod
    def first(
        cls, left: DataFrame, right: DataFrame, within: list[str]
    ) -> PrefixCogroup:
        """Build the initial cogroup, keying each row by each of its eligible one-term prefixes."""
        empty_prefix = array().cast("array<bigint>")
        left = left.withColumns({"path": empty_prefix, "left_at": lit(0)})
        right = right.withColumns({"path": empty_prefix, "right_at": lit(0)})
        cogroup = cls(left, right, [*within, "path"]).step()
        if "left_entries" in left.columns:
            return replace(cogroup, left=cogroup.left.where("left_at <= left_entries"))
        return cogroup

    def step(self) -> PrefixCogroup:
        """Extend each row's prefix with each of its suffix terms."""
        left = _extend_prefix(self.left, "left")
        right = _extend_prefix(self.right, "right")
        return replace(self, left=left, right=right, length=self.length + 1)._hopeful()

    @property
    def pairs(self) -> float:
        """The number of candidate pairs, including those with skewed prefixes."""
        return self._totals.pairs

    @property
    def has_crowds(self) -> bool:
        """Whether any skewed prefixes should be extended."""
        can_extend = self.length < MAX_PATH_LENGTH and not self.closing
        return can_extend and self._totals.costly_pairs > MIN_CROWDED_PAIRS

    def crowds(self, prune: Pruner) -> PrefixCogroup:
        """Filter to skewed prefixes, pruning right rows with identical prefixes and suffixes."""
        skewed_prefixes = self._busy_paths.where("crowded")
        left, right = (
            rows.join(skewed_prefixes, self.on, "left_semi")
            for rows in (self.left, self.right)
        )
        suffix_cols = [
            _suffix_values("right", name)
            for name in ("right_terms", *_value_array_columns(right))
        ]
        return replace(
            self, left=materialize(left), right=self._thinned(right, prune, suffix_cols)
        )

    def close(self, prune: Pruner) -> PrefixCogroup:
        """Cogroup the pairs that share only the prefix, keeping a few representative right rows."""
        left = self.left.withColumn("left_at", size("left_terms"))
        right = self.right.withColumn("right_at", size("right_terms"))
        closed = replace(self, left=left, right=right, closing=True)._hopeful()
        return replace(closed, right=self._thinned(closed.right, prune, []))

    def compare(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to the non-skewed prefixes, one bounded batch of tiles at a time."""
        left_cols, right_cols = (
            [*rows.columns, "tile"] for rows in (self.left, self.right)
        )
        # Timestamps arrive in the session time zone and must be returned in UTC.
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            left = table.select(left_cols).filter(table["left_at"].is_valid())
            right = table.select(right_cols).filter(table["right_at"].is_valid())
            if len(left) and len(right):
                for result in kernel(left, right):
                    yield from result.cast(arrow_schema).to_batches()

        left = self._tiled(self.left, "left", "right")
        right = self._tiled(self.right, "right", "left")
        combined = left.unionByName(right, allowMissingColumns=True)
        return combined.groupBy("batch").applyInArrow(apply_kernel, schema)

    def _hopeful(self) -> PrefixCogroup:
        """Keep the rows whose prefix and suffix terms can still reach their overlap threshold."""
        left, right = self.left, self.right
        if "left_need" in left.columns:
            upper_bound = expr("size(path) + size(left_terms) - left_at")
            if "left_gains" in left.columns:
                gains = concat(
                    _prefix_values("left", "left_gains"),
                    _suffix_values("left", "left_gains"),
                )
                upper_bound = aggregate(gains, lit(0.0), lambda acc, x: acc + x)
            left = left.where(upper_bound >= col("left_need"))
        if "right_need" in right.columns:
            right = right.where(
                "size(path) + size(right_terms) - right_at >= right_need"
            )
        return replace(self, left=left, right=right)

    def _tiled(self, rows: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to one band of its prefix's tiles and replicate it to each tile there."""
        columns, tile_keys = rows.columns, self.on
        if self.has_crowds or self._totals.oversized:
            band = pmod(xxhash64(*columns), nvl(f"{side}_tiles", lit(1)))
            other_bands = sequence(lit(0), nvl(f"{other_side}_tiles", lit(1)) - 1)
            tile_keys = [*self.on, "left_band", "right_band"]
            rows = (
                rows.join(self._busy_paths, self.on, "left")
                .where(f"nvl(NOT crowded AND {other_side}_tiles > 0, true)")
                .withColumn(f"{side}_band", band)
                .withColumn(f"{other_side}_band", explode(other_bands))
            )
        effective_rows = max(self._totals.rows, self._totals.steps / _STEPS_PER_ROW)
        batch_id = pmod(F.hash(*tile_keys), lit(1 + int(effective_rows / TILE_ROWS)))
        return rows.select(
            *columns, xxhash64(*tile_keys).alias("tile"), batch_id.alias("batch")
        )

    @property
    def _loads(self) -> DataFrame:
        left, right = (
            rows.selectExpr(
                *self.on,
                f"'{side}' AS side",
                f"1 + size({side}_terms) - {side}_at AS steps",
            )
            for side, rows in (("left", self.left), ("right", self.right))
        )
        return (
            left.union(right)
            .groupBy(*self.on)
            .agg(
                expr("count_if(side = 'left') AS left_rows"),
                expr("count_if(side = 'right') AS right_rows"),
                F.sum("steps").alias("steps"),
            )
            .withColumn("left_tiles", ceil(col("left_rows") / TILE_ROWS))
            .withColumn("right_tiles", ceil(col("right_rows") / TILE_ROWS))
            .withColumn("pairs", expr("double(left_rows) * right_rows"))
            .withColumn("costly", col("pairs") / col("steps") > PAIRS_PER_STEP)
            .withColumn("oversized", expr("left_tiles > 1 OR right_tiles > 1"))
        )

    @cached_property
    def _totals(self) -> Row:
        replicated_rows = "left_rows * greatest(right_tiles, 1) + right_rows * greatest(left_tiles, 1)"
        return self._loads.selectExpr(
            "zeroifnull(sum(pairs)) AS pairs",
            "zeroifnull(sum(pairs) FILTER (WHERE costly)) AS costly_pairs",
            f"zeroifnull(sum({replicated_rows})) AS rows",
            "zeroifnull(sum(steps)) AS steps",
            "count_if(oversized) AS oversized",
        ).first()

    @cached_property
    def _busy_paths(self) -> DataFrame:
        """The prefixes that are skewed or too large for a single tile."""
        prefix_stats = self._loads.withColumn(
            "crowded", col("costly") & lit(self.has_crowds)
        )
        hot_prefixes = prefix_stats.where("crowded OR oversized")
        return materialize_table(
            hot_prefixes.select(*self.on, "left_tiles", "right_tiles", "crowded")
        )

    def _thinned(
        self, right: DataFrame, prune: Pruner, suffix_cols: list[Column]
    ) -> DataFrame:
        prefix_cols = (
            _prefix_values("right", name) for name in _value_array_columns(right)
        )
        fingerprinted = right.withColumn(
            "likeness", fingerprint("path", *prefix_cols, *suffix_cols)
        )
        return materialize(
            prune(fingerprinted, [*self.on, "likeness"]).drop("likeness")
        )


def _extend_prefix(rows: DataFrame, side: str) -> DataFrame:
    pos_col, terms_col = f"{side}_at", f"{side}_terms"
    positions = expr(
        f"IF({pos_col} < size({terms_col}), sequence({pos_col} + 1, size({terms_col})), NULL)"
    )
    extended_prefix = expr(f"array_append(path, element_at({terms_col}, {pos_col}))")
    return rows.withColumn(pos_col, explode(positions)).withColumn(
        "path", extended_prefix
    )


def _prefix_values(side: str, values: str) -> Column:
    """Return the elements of the ``values`` array that correspond to the row's prefix terms."""
    position = f"int(array_position({side}_terms, term))"
    return expr(f"transform(path, term -> element_at({values}, {position}))")


def _suffix_values(side: str, values: str) -> Column:
    """Return the slice of the ``values`` array that follows the row's prefix."""
    return expr(f"slice({values}, {side}_at + 1, size({values}) - {side}_at)")


def _value_array_columns(right: DataFrame) -> list[str]:
    """Return the names of the array columns aligned element-wise with ``right_terms``."""
    excluded = ("right_terms", "right_vetoes", "right_need", "right_at")
    return [
        name
        for name in right.columns
        if name.startswith("right_") and name not in excluded
    ]
