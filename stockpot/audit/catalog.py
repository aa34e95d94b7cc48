"""Profiling and data quality reports for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from stockpot.functions.text import field_text, has_token
from stockpot.operators.rows import join_skewed
from stockpot.schemas import RECIPE_FIELDS, TEXT_FIELDS
from stockpot.sources.catalog import Catalog


def document_count(documents: DataFrame) -> DataFrame:
    """Return one row with ``total_docs``, the exact number of searchable documents."""
    return documents.agg(count("*").alias("total_docs"))


def sample_documents(documents: DataFrame, size: int = 5) -> DataFrame:
    """Return a deterministic sample: the first ``size`` documents ordered by id and key."""
    sample_keys = documents.select("id", "doc_key").orderBy("id", "doc_key").take(size)
    # Predicate pushdown on the collected keys lets Parquet skip the text of most other documents.
    sample_df = documents.where(
        col("doc_key").isin([row.doc_key for row in sample_keys])
    )
    return (
        sample_df.select("doc_key", *RECIPE_FIELDS).orderBy("id", "doc_key").limit(size)
    )


def field_summary(catalog: Catalog) -> DataFrame:
    """Return the stored data type, full-text flag and non-null count of each recipe field."""
    schema = catalog.stored_schema()
    field_stats = (
        struct(
            lit(name).alias("field"),
            lit(schema[name].dataType.simpleString()).alias("data_type"),
            lit(name in TEXT_FIELDS).alias("full_text"),
            count("*").alias("documents"),
            count(name).alias("filled"),
        )
        for name in RECIPE_FIELDS
    )
    return (
        catalog.read().agg(array(*field_stats).alias("fields")).select(inline("fields"))
    )


def batch_completeness(documents: DataFrame) -> DataFrame:
    """Count, per batch, documents with no tokens in each text field and unsearchable documents."""
    empty_checks = {field: ~has_token(field_text(field)) for field in TEXT_FIELDS}
    return documents.groupBy("batch_id").agg(
        count("*").alias("documents"),
        count_distinct("id").alias("distinct_ids"),
        *(
            count_if(is_empty).alias(f"void_{field}")
            for field, is_empty in empty_checks.items()
        ),
        count_if(empty_checks["title"] & empty_checks["ingredients"]).alias(
            "unsearchable"
        ),
    )


def count_copies_by_store(
    lake_df: DataFrame, documents: DataFrame, key: str = "id"
) -> DataFrame:
    """Count ``lake_copies`` and ``catalog_copies`` per ``key``. Ingestion keeps them equal."""
    lake_counts = lake_df.groupBy(key).agg(count("*").alias("lake_copies"))
    catalog_counts = documents.groupBy(key).agg(count("*").alias("catalog_copies"))
    return lake_counts.join(catalog_counts, key, "full").fillna(
        0, ["lake_copies", "catalog_copies"]
    )


def with_lake_copies(documents: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return each document with ``lake_copies``, the number of lake records sharing its id."""
    lake_counts = lake_df.groupBy("id").agg(count("*").alias("lake_copies"))
    joined_df = join_skewed(documents, lake_counts, "id", "left").fillna(
        0, "lake_copies"
    )
    return joined_df.select("doc_key", *RECIPE_FIELDS, "batch_id", "lake_copies")
