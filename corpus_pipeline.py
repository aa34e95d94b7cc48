"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns. ``data_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Empty input produces empty output in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from stockpot.llm import decontamination, jaccard_join, pseudonyms, queries
from stockpot.llm.tables import read_table
from stockpot.scratch import materialize_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    Each row is classified on its text alone. Null text is treated as empty.
    """
    return queries.fit_toxicity(spark, data_dir).remove_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard on five-word shingles).

    Identical rows are deduplicated. Documents with no words or no id never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pseudonymize PII in ``text``, preserving all rows, null texts and text lengths."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    pseudonymized_df = pseudonyms.pseudonymize(nested_df, queries.pseudonym_key(docs))
    row = col("row").withField("text", col("text"))
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each row's tokens into chunks and pack them into 2,048-token sequences.

    Null or empty text produces a single end-of-document token.
    """
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, data_dir), name)
    return docs
