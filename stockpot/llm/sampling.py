"""Bounded, deterministic sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from stockpot.llm.batches import sanitize_text
from stockpot.operators.rows import prepare_key_filter
from stockpot.scratch import materialize_table


@dataclass(frozen=True)
class SampleBound:
    """Row and byte limits for a training sample. Texts are not truncated, so both are needed."""

    rows: int
    text_bytes: int

    def draw(self, examples: DataFrame) -> pa.Table:
        """Collect a deduplicated sample of rows with ``text`` and labels.

        Selection depends only on the texts, not on ids, row order or partitioning.
        """
        size = octet_length("text")
        examples = examples.where(size <= self.text_bytes)
        num_rows, text_bytes = examples.agg(count("*"), F.sum(size)).first()
        fraction = min(self.rows / (num_rows or 1), self.text_bytes / (text_bytes or 1))
        return self._fetch(
            examples.where(_hash_fraction("text") < fraction), _hash_fraction("text")
        )

    def draw_stratified(self, examples: DataFrame, label_column: str) -> pa.Table:
        """Like :meth:`draw`, but stratified by ``label_column`` so rare labels are represented.

        Each stratum's allocation is proportional to the square root of its row count.
        """
        size = octet_length("text")
        stratum = xxhash64(label_column)
        examples = examples.where(size <= self.text_bytes)
        strata = examples.groupBy(stratum).agg(count("*"), F.sum(size))
        strata = materialize_table(strata.toDF("stratum", "rows", "bytes"), "strata")
        weight = sqrt("rows") / (strata.agg(F.sum(sqrt("rows"))).first()[0] or 1)
        max_fraction = least(
            self.rows / col("rows"), try_divide(lit(self.text_bytes), "bytes")
        )
        fractions = prepare_key_filter(
            strata.select("stratum", (weight * max_fraction).alias("share"))
        )
        is_sampled = (stratum == col("stratum")) & (
            _hash_fraction("text") < col("share")
        )
        # Rare labels have the highest sampled hash values, so trim any excess by a different hash.
        return self._fetch(
            examples.join(fractions, is_sampled, "left_semi"), F.hash("text")
        )

    def draw_labelled(
        self, docs: DataFrame, labels: DataFrame, id_column: str, text_column: str
    ) -> pa.Table:
        """Like :meth:`draw`, with labels joined from a separate table. Null labels are dropped.

        Labels are sampled first and then broadcast to avoid shuffling the corpus.
        """
        labels = (
            labels.dropna()
            .join(docs.select(id_column), id_column, "left_semi")
            .distinct()
        )
        fraction = self.rows / (labels.count() or 1)
        sampled = labels.where(_hash_fraction(id_column) < fraction).orderBy(
            _hash_fraction(id_column), *labels.columns
        )
        texts = docs.select(id_column, sanitize_text(text_column).alias("text"))
        examples = texts.join(broadcast(sampled.limit(self.rows)), id_column).drop(
            id_column
        )
        return self.draw(materialize_table(examples, "examples"))

    def _fetch(self, sampled: DataFrame, priority: Column) -> pa.Table:
        """Deduplicate and collect the sample.

        Sampling meets the limits only on average, so running totals by ``priority`` enforce them.
        """
        window = Window.orderBy(priority, *sampled.columns)
        cum_rows = count("*").over(window)
        cum_bytes = F.sum(octet_length("text")).over(window)
        within_limits = (cum_rows <= self.rows) & (cum_bytes <= self.text_bytes)
        flagged = sampled.distinct().select(
            struct("*").alias("example"), within_limits.alias("fits")
        )
        return flagged.where("fits").select("example.*").toArrow()


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``folds`` is ``fold``, for a stable hold-out split."""
    return crc32(col(id_column).cast("string").cast("binary")) % folds == fold


def _hash_fraction(column: str) -> Column:
    """Hash the column's value to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(column), 11) / float(1 << 53)
