"""Exact top-k similarity join between two tables of term sets.

Large inputs are searched in successive passes (waves): a small fraction of the right rows first,
then increasingly large ones, until all have been searched. The current k-th score is the threshold
for the next wave. The higher the threshold, the more of its frequent terms a left row can skip
(MaxScore; Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, lit, xxhash64

from stockpot.operators import bands
from stockpot.operators.overlap import Scoring, TermSets
from stockpot.scratch import materialize

# Up to this many comparisons, in total or per left row, a single wave is cheaper than several.
SINGLE_WAVE_PAIRS = 1_000_000_000
SINGLE_WAVE_PAIRS_PER_ROW = 32_768

# Approximate number of pairs compared per left row in the first wave, and the growth factor
# between consecutive waves.
FIRST_WAVE_PAIRS_PER_ROW = 4096
WAVE_GROWTH = 64

# Approximate number of pairs returned per left row by each wave of a banded search.
BAND_WAVE_PAIRS_PER_ROW = 32


def find_top_matches(
    term_sets: TermSets, key: str, scoring: Scoring, k: int, need: Column
) -> DataFrame:
    """Return the top ``k`` right rows that share a term with each left row, identified by ``key``.

    The result has the columns of :meth:`TermSets.pairs` plus ``rank``, from 1 to ``k``. ``need`` is
    an expression over a result row that gives the minimum overlap required to reach its score.
    """
    boundaries = _compute_wave_boundaries(term_sets)
    return _search_in_waves(
        term_sets,
        key,
        scoring,
        k,
        need,
        boundaries,
        lambda wave, fraction: wave.pairs(scoring, k),
    )


def find_top_dot_products(
    term_sets: TermSets, key: str, scoring: Scoring, k: int, resolution: float
) -> DataFrame:
    """Run a much faster :func:`find_top_matches` for scores that depend only on the overlap.

    The overlap is the dot product of positive ``left_weights`` and ``right_weights``. Overlaps that
    differ by more than ``resolution`` must score differently. Only ``left_need`` and
    ``left_entries`` may restrict the join.
    """
    left_term_count, right_term_count = bands.term_counts(term_sets)

    def search_wave(wave: TermSets, fraction: float) -> DataFrame:
        return bands.find_top_pairs(
            wave, (left_term_count, right_term_count * fraction), scoring, k, resolution
        )

    growth_factor = max(2, BAND_WAVE_PAIRS_PER_ROW // k)
    boundaries = [growth_factor * bands.RIGHT_BAND_TERMS / max(1, right_term_count)]
    while boundaries[-1] < 1:
        boundaries.append(boundaries[-1] * growth_factor)
    return _search_in_waves(
        term_sets,
        key,
        scoring,
        k,
        col("overlap") - resolution,
        boundaries[:-1],
        search_wave,
    )


def _search_in_waves(
    term_sets: TermSets,
    key: str,
    scoring: Scoring,
    k: int,
    need: Column,
    boundaries: list[float],
    search_wave: Callable[[TermSets, float], DataFrame],
) -> DataFrame:
    """Hash-partition the right rows into waves by their key and run ``search_wave`` on each.

    ``boundaries`` is the cumulative fraction of right rows searched after each wave but the last.
    """
    top_matches = None
    normalized_hash = xxhash64(*scoring.ties) / 2.0**64 + 0.5
    for start, end in zip([0.0, *boundaries], [*boundaries, 1.0]):
        if top_matches is None:
            first_wave = (
                replace(term_sets, right=term_sets.right.where(normalized_hash <= end))
                if boundaries
                else term_sets
            )
            candidates = search_wave(first_wave, end)
        else:
            left = _add_score_thresholds(
                term_sets.left, top_matches.where(col("rank") == k), key, need
            )
            right = term_sets.right.where(
                (normalized_hash > start) & (normalized_hash <= end)
            )
            candidates = search_wave(
                replace(term_sets, left=left, right=right), end - start
            )
            candidates = candidates.where("nvl(score >= bar, true)").drop("bar")
            candidates = candidates.unionByName(top_matches.drop("rank"))
        top_matches = materialize(scoring.first(candidates, [key], k, desc("score")))
    return top_matches


def _add_score_thresholds(
    left: DataFrame, kth_matches: DataFrame, key: str, need: Column
) -> DataFrame:
    """Add the score threshold ``bar`` (null below k matches) and raise ``left_need`` accordingly."""
    thresholds = kth_matches.select(key, col("score").alias("bar"), need.alias("need"))
    current_min_overlap = col("left_need") if "left_need" in left.columns else lit(0)
    with_thresholds = left.join(thresholds, key, "left").withColumn(
        "left_need", greatest(current_min_overlap, "need")
    )
    return materialize(with_thresholds.drop("need"))


def _compute_wave_boundaries(term_sets: TermSets) -> list[float]:
    if term_sets.comparisons <= SINGLE_WAVE_PAIRS:
        return []
    pairs_per_row = term_sets.comparisons / term_sets.left.count()
    if pairs_per_row <= SINGLE_WAVE_PAIRS_PER_ROW:
        return []
    first_fraction = min(0.25, FIRST_WAVE_PAIRS_PER_ROW / pairs_per_row)
    num_boundaries = math.ceil(math.log(1 / first_fraction, WAVE_GROWTH))
    return [
        first_fraction ** (1 - wave / num_boundaries) for wave in range(num_boundaries)
    ]
