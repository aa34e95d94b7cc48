"""Health reports for the recipe API: failures, new recipes and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnull,
    posexplode,
    sort_array,
    transform,
)

from stockpot.functions.json_text import get_json_int, json_type, members
from stockpot.functions.periods import week_start
from stockpot.ingest.responses import FIRST_ERROR_STATUS, read_fetches, unnest_records
from stockpot.operators.ordered import find_consecutive_runs
from stockpot.schemas import RECIPE_FIELDS
from stockpot.scratch import materialize


def key_profile(responses: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per top-level key and JSON type."""
    return (
        unnest_records(responses)
        .select("fetched_at", inline(members("record")))
        .groupBy(
            col("key").alias("key_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("in_schema", col("key_name").isin(*RECIPE_FIELDS))
    )


def weekly_health(responses: DataFrame) -> DataFrame:
    """Return weekly counts of fetch outcomes and of distinct and newly seen recipe ids."""
    fetches = materialize(
        read_fetches(responses).select(
            week_start("fetched_at").alias("week_start"),
            "http_status",
            "succeeded",
            transform("records", lambda record: get_json_int(record, "id")).alias(
                "ids"
            ),
        )
    )
    is_http_error = col("http_status") >= FIRST_ERROR_STATUS
    outcome_counts = fetches.groupBy("week_start").agg(
        count("*").alias("fetches"),
        count_if(isnull("http_status")).alias("no_answer"),
        count_if(is_http_error).alias("http_errors"),
        count_if("succeeded").alias("succeeded"),
        count_if(~is_http_error & ~col("succeeded")).alias("unusable"),
        F.sum(array_size("ids")).alias("records"),
    )
    id_counts = (
        fetches.select("week_start", explode(array_compact("ids")).alias("id"))
        .groupBy("id")
        .agg(sort_array(collect_set("week_start")).alias("weeks"))
        .select(posexplode("weeks").alias("earlier_weeks", "week_start"))
        .groupBy("week_start")
        .agg(
            count("*").alias("distinct_ids"),
            count_if(col("earlier_weeks") == 0).alias("new_ids"),
        )
    )
    return outcome_counts.join(id_counts, "week_start", "left").fillna(0)


def find_outages(responses: DataFrame) -> DataFrame:
    """Return each run of consecutive failed fetches with the time of the next successful one."""
    order_columns = ["fetched_at", "fetch_id"]
    outcomes = materialize(read_fetches(responses).select(*order_columns, "succeeded"))
    return (
        find_consecutive_runs(outcomes, [], order_columns, "succeeded")
        .where("NOT succeeded")
        .selectExpr(
            "fetch_id AS first_fetch_id",
            "fetched_at AS started_at",
            "length AS failures",
            "next.fetched_at AS recovered_at",
        )
    )
