"""Represent requests and recipes as deduplicated sets of full ingredient names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
)

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.names import grocery_names
from stockpot.operators.overlap import Scoring, TermSets, encode_side, build_vocabulary
from stockpot.operators.tiles import ColumnGetter
from stockpot.scratch import materialize


def with_baskets(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``request_id``, ``extra_cols``, the set of grocery ``names`` and its hash, ``basket``."""
    with_names = requests.select(
        "request_id", *extra_cols, grocery_names("groceries").alias("names")
    )
    return materialize(with_names.withColumn("basket", fingerprint("names")))


def distinct_name_sets(recipes: DataFrame) -> DataFrame:
    """Return each non-empty set of ``names`` with its count of ``recipes`` and their lowest ``id``."""
    name_sets = recipes.groupBy("names").agg(
        F.min("id").alias("id"), count("*").alias("recipes")
    )
    return materialize(name_sets).where(F.size("names") > 0)


def build_basket_term_sets(
    baskets: DataFrame, recipes: DataFrame, key_cols: Sequence[str]
) -> TermSets:
    """Encode distinct baskets and recipes (``key_cols`` and ``names``) for an overlap join.

    Left rows have ``basket`` and ``basket_size``; right rows have ``key_cols`` and ``size``.
    """
    size = F.size("names").cast("bigint")
    term = explode("names").alias("term")
    left = baskets.select("basket", "names").distinct()
    return TermSets.encode(
        left.select("basket", size.alias("basket_size"), term),
        ["basket", "basket_size"],
        recipes.select(*key_cols, size.alias("size"), term),
        [*key_cols, "size"],
    )


@dataclass(frozen=True)
class BasketIndex:
    """An index of distinct baskets, encoded once and reusable across joins with recipe tables.

    Uses prefix filtering: a recipe is looked up only by the one or two of its names that occur in
    the fewest baskets, since any matching basket contains one of them. Pairs are emitted directly
    by the tasks that find them, so a downstream aggregation reduces them before the shuffle.
    """

    _left: DataFrame
    _vocabulary: DataFrame

    @classmethod
    def of(cls, baskets: DataFrame) -> BasketIndex:
        distinct_baskets = baskets.select("basket", "names").distinct()
        terms = distinct_baskets.select("basket", explode("names").alias("term"))
        vocabulary = build_vocabulary(
            terms.groupBy("term").agg(count("*").alias("frequency"))
        )
        return cls(encode_side(terms, ["basket"], "left", vocabulary), vocabulary)

    def covering(self, recipes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Pair each ``basket`` with the ``key_cols`` and ``size`` of the recipes it fully covers."""
        size = F.size("names").cast("bigint").alias("size")
        terms = recipes.select(*key_cols, size, explode("names").alias("term"))
        right = encode_side(terms, [*key_cols, "size"], "right", self._vocabulary)
        term_sets = TermSets(self._left, right.withColumn("right_need", col("size")))
        subset_scoring = Scoring(
            lambda overlap, get_col: np.where(
                overlap == get_col("size"), overlap, np.nan
            )
        )
        return term_sets.pairs(subset_scoring).select("basket", *key_cols, "size")

    def lacking_one(self, recipes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Pair each basket with the overlapping recipes for which exactly one name is missing.

        Returns ``basket``, ``key_cols`` and the missing name, ``lacking``. Each name is weighted by
        the recipe's size plus the name's position, so the difference between the total weight and
        the overlap shows whether exactly one name is missing, and which.
        """

        def get_missing_position(
            overlap: np.ndarray, get_col: ColumnGetter
        ) -> np.ndarray:
            size = get_col("size")
            position = size * (3 * size - 1) / 2 - overlap - size
            return np.where((position >= 0) & (position < size), position, np.nan)

        exploded = recipes.select("*", posexplode("names").alias("position", "term"))
        terms = exploded.selectExpr(
            *key_cols, "term", "double(size(names) + position) AS weight"
        )
        right = encode_side(terms, key_cols, "right", self._vocabulary).join(
            recipes, list(key_cols)
        )
        size = F.size("names").cast("bigint")
        term_sets = TermSets(
            self._left.withColumn(
                "left_weights", array_repeat(lit(1.0), F.size("left_terms"))
            ),
            materialize(right.withColumns({"size": size, "right_need": size - 1})),
        )
        missing_name = get("names", col("score").cast("int")).alias("lacking")
        return term_sets.pairs(Scoring(get_missing_position)).select(
            "basket", *key_cols, missing_name
        )
