"""Queries that set up, compact, repair and restore the stored recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockpot.audit.catalog import document_count, field_summary
from stockpot.catalog import lake_files, upsert, versions
from stockpot.catalog.backfill import backfill_ingredients
from stockpot.plans.workspace import Workspace
from stockpot.schemas import RECIPE_FIELDS
from stockpot.scratch import materialize
from stockpot.sources.tables import Tables


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the catalog, rerun the setup, and summarize its fields."""
    catalog = Workspace.new(spark, "setup").catalog
    catalog.ensure()
    catalog.append(Tables(spark, data_dir).documents)
    catalog.ensure()
    return field_summary(catalog)


def catalog_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the setup result and document count before and after loading the catalog."""
    catalog = Workspace.new(spark, "ensure").catalog

    def run_setup(phase: str) -> DataFrame:
        status_cols = [
            lit(phase).alias("moment"),
            lit(catalog.ensure()).alias("created"),
        ]
        return document_count(catalog.read()).select(*status_cols, "total_docs")

    before_load = materialize(run_setup("before_load"))
    catalog.append(Tables(spark, data_dir).documents)
    return before_load.unionByName(run_setup("after_load"))


def catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the catalog to the latest document per recipe and write the result."""
    compacted = versions.compact(Tables(spark, data_dir).documents)
    return Workspace.new(spark, "compacted").store(compacted, "catalog")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a table of the latest recipe versions, twice to exercise idempotency."""
    tables = Tables(spark, data_dir)
    target_table = upsert.recipe_table(
        spark, Workspace.new(spark, "upsert").path("recipes")
    )
    upsert.load_documents(target_table, tables.documents)
    for _ in range(2):
        upsert.merge_messages(target_table, tables.topic.read())
    return target_table.read().select(*upsert.RECIPE_COLUMNS, "action")


def recipe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's versions with their validity intervals."""
    return versions.version_history(Tables(spark, data_dir).read_spread("recipe_docs"))


def ingredient_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ingredient lists, write the catalog, and return the affected documents."""
    tables = Tables(spark, data_dir)
    backfilled = backfill_ingredients(tables.documents, tables.responses)
    stored = Workspace.new(spark, "backfill").store(backfilled, "catalog")
    return stored.where("lacked_ingredients").select(
        "doc_key", "id", "ingredients", "fetch_id"
    )


def lake_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a catalog from the lake's files, rerun the restore, and read the catalog back."""
    lake_objects = Tables(spark, data_dir).lake_objects
    catalog = Workspace.new(spark, "restore").catalog
    for _ in range(2):
        lake_files.restore(lake_objects, catalog)
    return catalog.read().select("batch_id", *RECIPE_FIELDS)


def lake_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small files into weekly copies, rerun the job, and report on each week."""
    lake_objects = Tables(spark, data_dir).lake_objects
    output_path = Workspace.new(spark, "compaction").path("weekly")
    for _ in range(2):
        lake_files.compact_by_week(lake_objects, output_path)
    return lake_files.compaction_report(lake_objects, output_path)


def lake_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lake and the catalog contain the same recipes for each batch."""
    tables = Tables(spark, data_dir)
    return lake_files.reconcile(tables.lake_objects, tables.read_spread("recipe_docs"))
