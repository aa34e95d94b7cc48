"""Inverted index and collection statistics used for ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from stockpot.functions.text import field_text, tokens
from stockpot.schemas import TEXT_FIELDS
from stockpot.scratch import materialize_table
from stockpot.search import bm25
from stockpot.sources.batch_tables import AppendTable

POSTINGS_SCHEMA = (
    "doc_key string, field string, term string, tf bigint, dl bigint, is_first boolean"
)
_TERM_TOTALS_SCHEMA = (
    "field string, term string, df bigint, total_tf bigint, first_in bigint"
)


def tokenize_fields(
    df: DataFrame, keep_cols: Sequence[str], texts: Mapping[str, Column]
) -> DataFrame:
    """Tokenize each named text into its own row: ``keep_cols``, ``field`` (name) and ``tokens``."""
    field_structs = (
        struct(lit(name).alias("field"), tokens(text).alias("tokens"))
        for name, text in texts.items()
    )
    return df.select(*keep_cols, inline(array(*field_structs)))


def count_terms(
    df: DataFrame, keep_cols: Sequence[str], texts: Mapping[str, Column]
) -> DataFrame:
    """Compute term frequencies, returning one row per distinct token of each text.

    The output has ``keep_cols``, ``field``, ``term``, ``tf``, ``dl`` and ``is_first``.
    ``is_first`` flags one term per text, so summing it gives the number of texts.
    Counts are the run lengths of each row's sorted tokens, which avoids a shuffle.
    """
    run_ends = (
        "filter(sequence(1, size(tokens)), n -> NOT tokens[n - 1] <=> get(tokens, n))"
    )
    return (
        tokenize_fields(df, keep_cols, texts)
        .where("size(tokens) > 0")
        .withColumn("tokens", sort_array("tokens"))
        .withColumn("run_ends", expr(run_ends))
        .select("*", posexplode_outer("run_ends").alias("run", "run_end"))
        .selectExpr(
            *keep_cols,
            "field",
            "tokens[run_end - 1] AS term",
            "bigint(run_end - coalesce(get(run_ends, run - 1), 0)) AS tf",
            "bigint(size(tokens)) AS dl",
            "run = 0 AS is_first",
        )
    )


def recipe_texts(fields: Sequence[str] = TEXT_FIELDS) -> dict[str, Column]:
    """Map each of the given recipe field names to its text column."""
    return {field: field_text(field) for field in fields}


def postings(documents: DataFrame) -> DataFrame:
    """Build the inverted index of all three text fields, conforming to ``POSTINGS_SCHEMA``."""
    return count_terms(documents, ["doc_key"], recipe_texts())


def aggregate_term_totals(postings_df: DataFrame) -> DataFrame:
    """Aggregate postings by field and term, weighted by the ``copies`` column if present.

    The totals are additive across disjoint sets of documents.
    """
    copies = col("copies") if "copies" in postings_df.columns else lit(1)
    return postings_df.groupBy("field", "term").agg(
        F.sum(copies).alias("df"),
        F.sum(copies * col("tf")).alias("total_tf"),
        F.sum(copies * col("is_first").cast("int")).alias("first_in"),
    )


def compute_term_statistics(totals: DataFrame) -> DataFrame:
    """Add each term's ``idf``, and its field's ``n`` (non-empty document count) and ``avgdl``."""
    totals = materialize_table(totals, "term-totals")
    field_stats = totals.groupBy("field").agg(
        F.sum("first_in").alias("n"),
        (F.sum("total_tf") / F.sum("first_in")).alias("avgdl"),
    )
    # Safe to broadcast: one row per text field, so at most three rows.
    joined = totals.drop("first_in").join(broadcast(field_stats), "field")
    return joined.withColumn("idf", bm25.idf(col("df"), col("n")))


@dataclass(frozen=True)
class PostingsStore:
    """A persistent inverted index, built incrementally from batches of documents.

    Each batch also stores its term totals, so computing statistics never scans the postings.
    """

    spark: SparkSession
    path: str

    def add(self, documents: DataFrame, batch: int) -> None:
        """Index new documents, unless this batch number has already been indexed."""
        self._postings.append(
            postings(documents).sortWithinPartitions("field", "term"), batch
        )
        self._totals.append(
            aggregate_term_totals(self._postings.read_batches([batch])), batch
        )

    def read(self) -> DataFrame:
        """Read all postings: ``doc_key``, ``field``, ``term``, ``tf`` and ``dl``."""
        return self._postings.read().drop("is_first")

    def statistics(self) -> DataFrame:
        """Run :func:`compute_term_statistics` over all indexed batches."""
        sums = (F.sum(name).alias(name) for name in ("df", "total_tf", "first_in"))
        return compute_term_statistics(
            self._totals.read().groupBy("field", "term").agg(*sums)
        )

    @property
    def _postings(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/postings", POSTINGS_SCHEMA)

    @property
    def _totals(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/term-totals", _TERM_TOTALS_SCHEMA)
