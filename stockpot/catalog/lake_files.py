"""Restore, compaction and reconciliation jobs for the lake's batch files.

Files are passed as a DataFrame with columns ``object_name``, ``written_at`` and ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.periods import week_start
from stockpot.functions.text import strip
from stockpot.ingest.messages import with_recipe
from stockpot.schemas import RECIPE_SCHEMA, RECIPE_FIELDS
from stockpot.sources import files
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import write_json_lines
from stockpot.sources.weekly import Batch

# A batch is either a batch_id=<batch id> directory or a single recipes_batch_<batch id>.json file.
_BATCH_FOLDER = r"\Abatch_id=([^/]*)/"
_BATCH_ID_AFFIXES = r"\Arecipes_batch_|\.json\z"


def read_objects(spark: SparkSession, base_path: str) -> DataFrame:
    """Read each ``.json`` file under a directory or bucket as a row, named by its relative path."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, base_path)
    depth = fs.makeQualified(hadoop_path).depth()
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    return reader.text(base_path, wholetext=True).select(
        _unquote(relative_path).alias("object_name"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("body"),
    )


def lake_lines(objects: DataFrame) -> DataFrame:
    """Parse each line of each file independently. ``id`` is null for lines without a recipe."""
    name = col("object_name")
    batch_id = when(
        name.rlike(_BATCH_FOLDER), _unquote(regexp_extract(name, _BATCH_FOLDER, 1))
    )
    lines = objects.select(
        "object_name",
        batch_id.otherwise(regexp_replace(name, _BATCH_ID_AFFIXES, "")).alias(
            "batch_id"
        ),
        "written_at",
        posexplode(split("body", "\n")).alias("line_number", "line"),
    )
    return with_recipe(lines, col("line"))


def restore(objects: DataFrame, catalog: Catalog) -> None:
    """Index the lake's recipes, keyed by file and line number so that reruns are idempotent."""
    recipes = lake_lines(objects).where(col("id").isNotNull())
    doc_key = concat_ws(":", lit("lake"), "object_name", "line_number").alias("doc_key")
    indexed_at = col("written_at").alias("indexed_at")
    catalog.add(
        Batch.of(recipes.select(doc_key, *RECIPE_FIELDS, "batch_id", indexed_at))
    )


def compact_by_week(objects: DataFrame, path: str) -> None:
    """Copy recipes into a few large files per weekly partition. Reruns overwrite those weeks."""
    recipes = lake_lines(objects).where(col("id").isNotNull())
    week = week_start("written_at").alias("week_start")
    weekly_df = recipes.select(*RECIPE_FIELDS, "batch_id", week)
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    write_json_lines(weekly_df.hint("rebalance", "week_start"), path, "week_start")


def compaction_report(objects: DataFrame, path: str) -> DataFrame:
    """Return weekly counts of source files, malformed lines and compacted records at ``path``."""
    source_stats = (
        lake_lines(objects)
        .groupBy(week_start("written_at").alias("week_start"))
        .agg(
            count_if(col("line_number") == 0).alias("objects"),
            count_if(isnull("id") & (strip("line") != "")).alias("damaged"),
        )
    )
    compacted_stats = (
        objects.sparkSession.read.schema(
            f"{RECIPE_SCHEMA}, batch_id string, week_start date"
        )
        .json(path)
        .groupBy("week_start")
        .agg(
            count("*").alias("lake_rows"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct("batch_id").alias("batches"),
        )
    )
    return source_stats.join(compacted_stats, "week_start", "left").fillna(0)


def reconcile(objects: DataFrame, documents: DataFrame) -> DataFrame:
    """Reconcile lake and catalog recipes per batch, counting unmatched copies on each side."""

    def fingerprint_recipes(df: DataFrame, in_lake: bool) -> DataFrame:
        # Lines without a recipe are not counted, but are kept to show that their file exists.
        recipe_hash = when(col("id").isNotNull(), fingerprint(*RECIPE_FIELDS))
        return df.select(
            "batch_id", recipe_hash.alias("recipe"), lit(in_lake).alias("in_lake")
        )

    recipe_counts = (
        fingerprint_recipes(lake_lines(objects), in_lake=True)
        .unionByName(fingerprint_recipes(documents, in_lake=False))
        .groupBy("batch_id", "recipe")
        .agg(
            count_if(col("in_lake") & col("recipe").isNotNull()).alias("lake"),
            count_if(~col("in_lake")).alias("catalog"),
            F.max("in_lake").alias("has_object"),
        )
    )
    count_diff = col("lake") - col("catalog")
    batch_stats = recipe_counts.groupBy("batch_id").agg(
        F.sum("lake").alias("lake_rows"),
        F.sum("catalog").alias("catalog_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("lake_only"),
        F.sum(greatest(-count_diff, lit(0))).alias("catalog_only"),
        F.max("has_object").alias("has_object"),
    )
    status = (
        when(~col("has_object"), "no_object")
        .when(col("catalog_rows") == 0, "no_documents")
        .when(col("lake_only") + col("catalog_only") > 0, "differs")
        .otherwise("equal")
    )
    return batch_stats.withColumn("status", status).drop("has_object")


def _unquote(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
