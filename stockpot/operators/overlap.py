"""Set-similarity join on shared terms that avoids a row explosion on frequent terms.

An equi-join on the term pairs every request that lists salt with every recipe that uses it. This
join gives the same results but emits only the pairs that the caller keeps:

* Terms are ordered rarest first, and a pair is compared only at its first shared term. A row skips
  its most frequent terms when these alone cannot reach its minimum overlap (prefix filtering;
  Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
* Where a term is still a hot key on both sides, rows that have become interchangeable are merged,
  and the rest are regrouped by their first two shared terms, then three. Such a sequence of terms
  is called a *prefix path*.
* The rows of a prefix path are salted into *tiles* of bounded size. Each row carries all its terms,
  so a task scores a tile locally and no pair is shuffled just to be aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    reverse,
    sort_array,
    struct,
    xxhash64,
)

from stockpot.operators.meetings import PrefixCogroup, Pruner
from stockpot.operators.rows import top_k_per_group, union_all
from stockpot.operators.tiles import (
    ColumnGetter,
    SharedElements,
    Tiles,
    top_k_per_row,
    concat_in_batches,
)
from stockpot.scratch import materialize, materialize_table

# Larger than any array length, and small enough for its square to be exact in a double.
_LIST_LIMIT = 2.0**26

# A term's weight is multiplied by this if pairs sharing the term belong to another prefix path.
_EXCLUDED_PAIR_SENTINEL = -1e100


@dataclass(frozen=True)
class Scoring:
    """How pairs are scored and ranked. ``score`` and ``contribution`` run on NumPy arrays in tasks.

    Attributes:
        score: Computes scores from overlaps and the rows' other columns. Must be non-decreasing
            in the overlap. NaN excludes a pair and must be propagated.
        ties: Right-side columns that identify a row and break ties, in ascending order.
        traits: The other right-side columns that the score depends on.
        one_per: A right-side column to deduplicate results on. Must be first in ``ties``.
        contribution: The positive amount that a shared term adds to the overlap. Defaults to the
            product of its ``left_weights`` and ``right_weights`` entries, or 1 without weights.
        contenders: Overrides the default candidate pruning, which keeps only the first rows by
            ``ties`` among right rows with equal overlap and ``traits``.
    """

    score: Callable[[np.ndarray, ColumnGetter], np.ndarray]
    ties: Sequence[str] = ()
    traits: Sequence[str] = ()
    one_per: str | None = None
    contribution: Callable[[ColumnGetter], np.ndarray] | None = None
    contenders: Pruner | None = None

    def first(
        self, df: DataFrame, group_cols: list[str], k: int, *order: Column
    ) -> DataFrame:
        """Return the top ``k`` rows per group by ``order`` and ``ties``, with their ``rank``."""
        if self.one_per:
            df = top_k_per_group(
                df, [*group_cols, self.one_per], [*order, *self.ties], 1
            )
        return top_k_per_group(df, group_cols, [*order, *self.ties], k)


def lexicographic_score(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Combine two counts into one score that ranks by ``primary``, then by ``secondary``."""
    return primary * _LIST_LIMIT + secondary


def build_overlap_scoring(size_col: str) -> Scoring:
    """Rank by shared term count descending, then by ``size_col`` and ``id`` ascending."""
    return Scoring(
        lambda overlap, get_col: lexicographic_score(overlap, -get_col(size_col)),
        ties=["id"],
        traits=[size_col],
    )


@dataclass(frozen=True)
class TermSets:
    """Two DataFrames whose rows hold sets of term IDs, in ``left_terms`` and ``right_terms``.

    Optional columns restrict the join. ``left_need`` is a row's minimum overlap, and ``left_gains``
    is an upper bound on each of its terms' contributions (1 by default). ``right_need`` is a
    minimum number of shared terms. A pair is excluded if the arrays ``left_vetoes`` and
    ``right_vetoes`` intersect, or if its rows differ in the ``within`` columns.

    These minimums and upper bounds must be valid, since they are used to prune large inputs. The
    only way to trade recall for speed is ``left_entries``, a prefix length: a pair must then share
    a term in that prefix of its left row, regardless of input size.

    Joins that share a right side can all be passed the same list as ``banded``. A banded search
    then partitions that side only once and caches it in the list.
    """

    left: DataFrame
    right: DataFrame
    within: Sequence[str] = ()
    banded: list[tuple[DataFrame, DataFrame]] | None = None

    @classmethod
    def encode(
        cls,
        left: DataFrame,
        left_keys: Sequence[str],
        right: DataFrame,
        right_keys: Sequence[str],
    ) -> TermSets:
        """Encode DataFrames with one row per key and ``term`` as one array of term IDs per key.

        Terms that occur on only one side are dropped. Any other column, such as ``weight``, becomes
        an array aligned with the terms, such as ``left_weights``.
        """
        terms_df = left.selectExpr("term", "true AS is_left").union(
            right.selectExpr("term", "false")
        )
        vocabulary = build_vocabulary(
            terms_df.groupBy("term")
            .agg(
                F.max("is_left").alias("wanted"),
                count_if(~col("is_left")).alias("frequency"),
            )
            .where("wanted AND frequency > 0")
        )
        return cls(
            encode_side(left, left_keys, "left", vocabulary),
            encode_side(right, right_keys, "right", vocabulary),
        )

    @property
    def comparisons(self) -> float:
        """The number of pairs that would be compared if no prefix path were split."""
        return self._first_meeting.pairs

    def pairs(self, scoring: Scoring, k: int | None = None) -> DataFrame:
        """Return one row per pair that shares a term and has a ``score``, with its ``overlap``.

        If ``k`` is given, pairs that cannot be in a left row's top ``k`` may be pruned. The result
        has the columns of both sides, except for the arrays and minimum overlaps.
        """

        def prune_candidates(df: DataFrame, group_cols: list[str]) -> DataFrame:
            return (
                scoring.first(df, [*group_cols, *scoring.traits], k).drop("rank")
                if k
                else df
            )

        cogroups = self._meetings(scoring.contenders or prune_candidates)
        columns = [passthrough_columns(df) for df in (self.left, self.right)]
        return union_all(
            _score_pairs(cogroup, *columns, scoring, k) for cogroup in cogroups
        )

    def count_partners(self, keys: Sequence[str]) -> DataFrame:
        """For each left row, sum ``copies`` over the right rows that share a term with it.

        Returns ``keys`` and ``partners``, and may omit unmatched rows. By inclusion-exclusion, a
        hot prefix path contributes just its size, with the sign alternating by path length.
        On other paths a pair is counted if it shares no later term.
        """

        def sum_copies(df: DataFrame, group_cols: list[str]) -> DataFrame:
            representative = F.first(struct("right_terms", "right_at")).alias("sample")
            merged_df = df.groupBy(*group_cols).agg(
                representative, F.sum("copies").alias("copies")
            )
            return merged_df.select(*group_cols, "sample.*", "copies")

        counts_df = union_all(
            _count_pairs(cogroup, keys).withColumn(
                "sign", lit(1 if cogroup.length % 2 else -1)
            )
            for cogroup in self._meetings(sum_copies)
        )
        return counts_df.groupBy(*keys).agg(expr("sum(sign * copies) AS partners"))

    @cached_property
    def _first_meeting(self) -> PrefixCogroup:
        return PrefixCogroup.first(self.left, self.right, list(self.within))

    def _meetings(self, pruner: Pruner) -> Iterator[PrefixCogroup]:
        cogroup = self._first_meeting
        yield cogroup
        while cogroup.has_crowds:
            hot_groups = cogroup.crowds(pruner)
            yield hot_groups.close(pruner)
            cogroup = hot_groups.step()
            yield cogroup


def build_vocabulary(terms_df: DataFrame) -> DataFrame:
    """Materialize a vocabulary of each ``term``, its ``frequency`` and a unique ID, ``number``."""
    term_id = monotonically_increasing_id().alias("number")
    return materialize_table(
        terms_df.select("term", "frequency", term_id), "vocabulary"
    )


def prefix_entries_for_gain(min_gain: Column) -> Column:
    """Compute ``left_entries`` to skip trailing terms whose total gain is below ``min_gain``."""

    def accumulate(acc: Column, term_gain: Column) -> Column:
        remaining_gain = acc.lacking - term_gain
        prefix_length = acc.entries + (remaining_gain <= 0).cast("int")
        return struct(remaining_gain.alias("lacking"), prefix_length.alias("entries"))

    initial = struct(min_gain.cast("double").alias("lacking"), lit(0).alias("entries"))
    return aggregate(reverse("left_gains"), initial, accumulate).entries


def encode_side(
    df: DataFrame, keys: Sequence[str], side: str, vocabulary: DataFrame
) -> DataFrame:
    """Encode one ``side`` as in :meth:`TermSets.encode`, using a reusable ``vocabulary``."""
    value_cols = [name for name in df.columns if name not in (*keys, "term")]
    array_fields = {
        f"{side}_terms": "number",
        **{f"{side}_{name}s": name for name in value_cols},
    }
    entry = struct("frequency", xxhash64("term"), "number", *value_cols)
    return materialize(
        df.join(vocabulary, "term")
        .groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            *keys,
            *(
                col("entries")[name].alias(alias)
                for alias, name in array_fields.items()
            ),
        )
    )


def passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns of one side that are passed through to the join output."""
    return [name for name in df.columns if not name.startswith(("left_", "right_"))]


def _score_pairs(
    cogroup: PrefixCogroup,
    left_cols: list[str],
    right_cols: list[str],
    scoring: Scoring,
    k: int | None,
) -> DataFrame:
    task_scoring = replace(scoring, contenders=None)

    def score_tiles(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        tiles = Tiles(left, right, task_scoring.ties)
        left = tiles.left.select(left_cols)
        right = tiles.right.select(right_cols)
        for left_rows, right_rows, *metrics in concat_in_batches(
            _top_k_per_block(tiles, task_scoring, k)
        ):
            arrays = [
                *left.take(left_rows).columns,
                *right.take(right_rows).columns,
                *metrics,
            ]
            yield pa.table(arrays, [*left_cols, *right_cols, "overlap", "score"])

    schemas = (
        cogroup.left.select(left_cols).schema,
        cogroup.right.select(right_cols).schema,
    )
    schema_ddls = [schema.toNullable().toDDL() for schema in schemas]
    return cogroup.compare(
        score_tiles, ", ".join([*schema_ddls, "overlap double", "score double"])
    )


def _top_k_per_block(tiles: Tiles, scoring: Scoring, k: int | None) -> Iterator[tuple]:
    """Yield the left indices, right indices, overlaps and scores of each block's top pairs."""

    def compute_contributions(
        left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        return factors[left_idx] * scoring.contribution(
            tiles.columns(left_idx, right_idx)
        )

    terms = SharedElements(tiles, "terms")
    factors = np.where(tiles.passed_over(), _EXCLUDED_PAIR_SENTINEL, 1.0)
    weights = [factors]
    if "right_weights" in tiles.right.column_names:
        weights = [
            factors * tiles.values("left_weights"),
            tiles.values("right_weights"),
        ]
    exclusions = (
        SharedElements(tiles, "vetoes")
        if "left_vetoes" in tiles.left.column_names
        else None
    )
    for left_rows, right_rows in tiles.blocks():
        if scoring.contribution:
            overlap = terms.total(left_rows, right_rows, compute_contributions)
        else:
            overlap = terms.dot(left_rows, right_rows, *weights)
        np.putmask(overlap, overlap < 0, np.nan)
        if exclusions:
            np.putmask(overlap, exclusions.dot(left_rows, right_rows) > 0, np.nan)
        get_col = tiles.columns((left_rows, None), right_rows)
        scores = scoring.score(overlap, get_col)
        top_idx = top_k_per_row(
            scores, k, get_col(scoring.one_per) if scoring.one_per else None
        )
        yield top_idx[0] + left_rows.start, top_idx[1] + right_rows.start, overlap[
            top_idx
        ], scores[top_idx]


def _count_pairs(cogroup: PrefixCogroup, keys: Sequence[str]) -> DataFrame:
    """Return the ``copies`` counted for each left row in this cogroup."""
    if cogroup.closing:
        return cogroup.left.join(cogroup.right, cogroup.on).select(*keys, "copies")

    def count_matches(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        tiles = Tiles(left, right)
        terms = SharedElements(tiles, "terms")
        suffix_mask = tiles.later()
        copies = tiles.values("copies")
        counts = np.zeros(len(left), int)
        for left_rows, right_rows in tiles.blocks():
            counts[left_rows] = (
                terms.dot(left_rows, right_rows, suffix_mask) == 0
            ) @ copies[right_rows]
        yield tiles.left.select(keys).append_column("copies", pa.array(counts))

    schema = cogroup.left.select(*keys).schema.toNullable().toDDL()
    return cogroup.compare(count_matches, f"{schema}, copies bigint")
