"""Suggest ingredient substitutes from a user's pantry, based on other users' votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, count, count_if, explode, struct

from stockpot.functions.names import name_set
from stockpot.functions.text import fold
from stockpot.operators.rows import latest
from stockpot.scratch import materialize_table

_PAIR_COLUMNS = ["ingredient", "stand_in"]


def get_approved_substitutions(swaps: DataFrame) -> DataFrame:
    """Return each ``ingredient`` and ``stand_in`` pair whose ``accepts`` exceed half its ``votes``.

    A user's vote on a pair is their latest report with a non-null ``accepted``.
    """
    valid_reports = swaps.select(
        *(fold(name).alias(name) for name in _PAIR_COLUMNS),
        "user_id",
        "tried_at",
        "swap_id",
        "accepted",
    ).where(
        "accepted IS NOT NULL AND ingredient != '' AND stand_in NOT IN ('', ingredient)"
    )
    return (
        latest(valid_reports, [*_PAIR_COLUMNS, "user_id"], ["tried_at", "swap_id"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(count_if("accepted").alias("accepts"), count("*").alias("votes"))
        .where("2 * accepts > votes")
    )


def suggest_substitutes(
    checks: DataFrame, documents: DataFrame, swaps: DataFrame
) -> DataFrame:
    """For each missing ingredient, pick the best approved substitute from the check's unused groceries.

    Candidates are ranked by most ``accepts``, then fewest ``votes``, then name. Missing and unused
    names are paired within a check's row to avoid join fan-out on ingredients with many substitutes.
    """
    recipe_ingredients = documents.select(
        "doc_key", name_set("ingredients").alias("need")
    )
    best_substitute = F.min(
        struct(-col("accepts"), "votes", "stand_in", "accepts")
    ).alias("best")
    return (
        checks.withColumn("have", name_set("have"))
        .join(recipe_ingredients, "doc_key")
        .withColumn("spare", array_except("have", "need"))
        .select(
            "check_id",
            "spare",
            explode(array_except("need", "have")).alias("ingredient"),
        )
        .select("check_id", "ingredient", explode("spare").alias("stand_in"))
        .join(
            materialize_table(get_approved_substitutions(swaps), "swaps"), _PAIR_COLUMNS
        )
        .groupBy("check_id", "ingredient")
        .agg(best_substitute)
        .select("check_id", "ingredient", "best.stand_in", "best.accepts", "best.votes")
    )
