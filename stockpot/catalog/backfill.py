"""Backfill ingredient lists that the source sent under ``items``, a key dropped at ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_size, isnull, transform

from stockpot.functions.json_text import get_json_array, get_json_string
from stockpot.ingest.responses import unnest_records
from stockpot.operators.rows import add_column_once, join_skewed, latest


def backfill_ingredients(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill null ``ingredients`` from the latest source record of the same id that has item names.

    ``lacked_ingredients`` flags the backfill candidates, and ``fetch_id`` identifies the fetch
    that supplied the list, if any. All other documents pass through unchanged, without a shuffle.
    """
    flagged_df = documents.withColumn("lacked_ingredients", isnull("ingredients"))
    missing_df = flagged_df.where("lacked_ingredients").drop("ingredients")
    backfilled_df = join_skewed(
        missing_df, _latest_ingredients(responses), "id", "left"
    )
    return flagged_df.where("NOT lacked_ingredients").unionByName(
        backfilled_df, allowMissingColumns=True
    )


def _latest_ingredients(responses: DataFrame) -> DataFrame:
    names = transform(
        get_json_array("record", "items"), lambda item: get_json_string(item, "name")
    )
    records = add_column_once(
        unnest_records(responses), "ingredients", array_compact(names)
    )
    non_empty_df = records.where(array_size("ingredients") > 0).drop("record")
    latest_df = latest(non_empty_df, ["id"], ["fetched_at", "fetch_id", "pos"])
    return latest_df.select("id", "ingredients", "fetch_id")
