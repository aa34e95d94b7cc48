"""Implicit-feedback ALS with key salting to handle skewed users and recipes.

ALS puts all rows of a user, and all rows of a recipe, in a single block. Hot keys are therefore
split into several salted keys, which are fitted as separate keys. The original key's factors are
then solved from sums over all its rows (Hu, Koren and Volinsky, "Collaborative filtering for
implicit feedback datasets", 2008).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    flatten,
    lit,
    pandas_udf,
    pmod,
    transform,
    xxhash64,
    zeroifnull,
)

from stockpot.operators.ordered import OrderedGroups
from stockpot.scratch import materialize, materialize_table

ROWS_PER_ALIAS = 100_000

RANK = 12
CONFIDENCE = 5.0
REGULARIZATION = 0.3


def factorize(interactions: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on distinct ``(user_id, id)`` rows; return ``user_factors`` and ``recipe_factors``."""
    salted, users = salt_keys(interactions, "user_id", "id", "user")
    salted, recipes = salt_keys(salted, "id", "user_id", "item")
    salted = materialize(salted)
    num_blocks = interactions.rdd.getNumPartitions()
    model = ALS(
        rank=RANK,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        regParam=REGULARIZATION,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(salted.withColumn("rating", lit(1.0)))
    user_factors = model.userFactors
    item_factors = model.itemFactors
    users = _merge_salted_factors(
        users, user_factors, salted.select("user_id", "item"), item_factors
    )
    recipes = _merge_salted_factors(
        recipes, item_factors, salted.select("id", "user"), user_factors
    )
    return users.toDF("user_id", "user_factors"), recipes.toDF("id", "recipe_factors")


def salt_keys(
    rows: DataFrame, key: str, salt_column: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Add column ``name`` with a 32-bit salted id for ``key``, chosen by hashing ``salt_column``.

    Also returns each ``key`` with its ``first`` salted id and number of salts (``aliases``).
    """
    salt_counts = rows.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_ALIAS).alias("aliases")
    )
    offsets = (
        OrderedGroups.of(salt_counts, [], [key])
        .preceding(first=(F.sum, col("aliases")))
        .rows
    )
    keys = materialize_table(
        offsets.select(key, zeroifnull("first").alias("first"), "aliases")
    )
    salted_id = col("first") + pmod(xxhash64(salt_column), "aliases")
    salted = rows.join(keys, key).select(
        *rows.columns, salted_id.cast("int").alias(name)
    )
    return salted, keys.withColumnRenamed(key, "key")


def solve_factors(pairs: DataFrame, fixed_factors: DataFrame) -> DataFrame:
    """Run one ALS step: solve the ``factors`` of each ``key`` given all of ``fixed_factors``.

    ``pairs`` is ``(key, partner)`` and ``fixed_factors`` is ``(partner, factors)``. The sums use
    map-side partial aggregation, so a key can have any number of rows.
    """

    def sum_arrays(values: Column) -> Column:
        return vector_to_array(Summarizer.sum(array_to_vector(values)))

    factors = col("factors")
    outer_product = flatten(
        transform(factors, lambda a: transform(factors, lambda b: a * b))
    )
    gramian = np.array(fixed_factors.agg(sum_arrays(outer_product)).first()[0])

    @pandas_udf("array<float>")
    def solve(
        counts: pd.Series, outer_sums: pd.Series, factor_sums: pd.Series
    ) -> pd.Series:
        lhs = (gramian + CONFIDENCE * np.stack(outer_sums)).reshape(-1, RANK, RANK)
        lhs += REGULARIZATION * np.multiply.outer(counts.to_numpy(), np.eye(RANK))
        rhs = (1 + CONFIDENCE) * np.stack(factor_sums)[:, :, None]
        return pd.Series(list(np.linalg.solve(lhs, rhs)[:, :, 0].astype(np.float32)))

    totals = pairs.join(fixed_factors, "partner").groupBy("key")
    totals = totals.agg(
        count("*"), sum_arrays(outer_product), sum_arrays(factors)
    ).toDF("key", "n", "outer", "sum")
    return totals.select("key", solve("n", "outer", "sum").alias("factors"))


def _merge_salted_factors(
    keys: DataFrame,
    fitted_factors: DataFrame,
    pairs: DataFrame,
    fixed_factors: DataFrame,
) -> DataFrame:
    """Return factors per key, reusing ``fitted_factors`` for unsplit keys and solving hot keys."""
    unsplit_keys = keys.where("aliases = 1").join(
        fitted_factors.toDF("first", "factors"), "first"
    )
    factors = unsplit_keys.select("key", "factors")
    hot_keys = keys.where("aliases > 1")
    if not hot_keys.isEmpty():
        pairs = pairs.toDF("key", "partner").join(hot_keys, "key", "left_semi")
        factors = factors.union(
            solve_factors(pairs, fixed_factors.toDF("partner", "factors"))
        )
    return materialize(factors)
