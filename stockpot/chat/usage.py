"""Bot usage metrics: retention, request preferences, retries and active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    explode,
    isnotnull,
    lit,
    nvl,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from stockpot.functions.answers import MEAL_TYPES, minutes_limit
from stockpot.functions.names import grocery_names, missing_names
from stockpot.functions.periods import seconds_between, utc_day, week_start
from stockpot.functions.text import fold
from stockpot.operators.ordered import OrderedGroups

TIME_BAND_MINUTES = (15, 30, 60)

# Theta sketches with 2^14 entries are exact up to that many users, with about 1% error above it.
_SKETCH_SIZE_LOG2 = 14


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week of their first request."""
    weeks_per_user = requests.groupBy("user_id").agg(
        collect_set(week_start("requested_at")).alias("weeks")
    )
    activity_df = (
        weeks_per_user.selectExpr(
            "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "cohort_week",
            F.expr("datediff(week, cohort_week) div 7").alias("weeks_later"),
        )
        .agg(count("*").alias("active_users"))
    )
    # A cohort has one row per week and all its users are active in week 0, so the max is its size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohorts = activity_df.withColumn("cohort_users", cohort_size)
    return cohorts.withColumn("retention", col("active_users") / col("cohort_users"))


def preference_cube(requests: DataFrame, diet_rules: DataFrame) -> DataFrame:
    """Count requests and users by meal, time band and diet, with ``all`` marking subtotals."""
    meal = fold("meal_type")
    minutes = minutes_limit("prep_time")
    time_band = when(minutes.isNull(), "other")
    for limit in TIME_BAND_MINUTES:
        time_band = time_band.when(minutes <= limit, f"up_to_{limit}")
    known_diets = (
        diet_rules.select(fold("diet").alias("known"))
        .where("known != 'all'")
        .distinct()
    )
    diet_kind = when(fold("diet") == "none", "none").otherwise(
        nvl("known", lit("other"))
    )
    dimensions = {
        "meal": when(meal.isin(*MEAL_TYPES), meal).otherwise("other"),
        "time_band": time_band.otherwise(f"over_{TIME_BAND_MINUTES[-1]}"),
        "diet_kind": diet_kind,
    }
    return (
        requests.join(known_diets, fold("diet") == col("known"), "left")
        .groupBy("user_id", *(expr.alias(name) for name, expr in dimensions.items()))
        .count()
        .cube(*dimensions)
        .agg(F.sum("count").alias("requests"), count_distinct("user_id").alias("users"))
        .fillna("all", list(dimensions))
    )


def quick_retries(requests: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Return requests made soon after the user's previous one, with groceries added and removed."""
    order_columns = ["requested_at", "request_id"]
    groups = OrderedGroups.of(
        requests.select("user_id", *order_columns, "groceries"),
        ["user_id"],
        order_columns,
    )
    current_names = grocery_names("groceries")
    previous_names = grocery_names("previous.groceries")
    return (
        groups.preceding(previous=(F.max, groups.row("groceries")))
        .rows.select(
            "request_id",
            col("previous.request_id").alias("previous_id"),
            "user_id",
            seconds_between("previous.requested_at", "requested_at").alias(
                "gap_seconds"
            ),
            missing_names(previous_names, current_names).alias("added"),
            missing_names(current_names, previous_names).alias("removed"),
        )
        .where(col("gap_seconds") <= within_seconds)
    )


def active_users(chat: DataFrame, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Estimate distinct users over the trailing ``window_days`` for each day with activity.

    The log is scanned once to build daily Theta sketches, which are merged for longer windows.
    """
    daily_sketches = (
        chat.where(isnotnull("user_id"))
        .groupBy(utc_day("ts").alias("day"))
        .agg(theta_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("users"))
    )

    def estimate_users(days: int):
        sketches = when(col("age") < days, col("users"))
        merged_sketch = theta_union_agg(sketches, _SKETCH_SIZE_LOG2)
        return theta_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", "age").alias("active_day"))
        .agg(F.min("age").alias("age"), *map(estimate_users, window_days))
        .where("age = 0")
        .drop("age")
    )
