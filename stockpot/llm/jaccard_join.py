"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, and only one representative per
class is joined. PartEnum signatures group the representatives into candidate pools, and the sets
in each pool are then compared exactly. A pool that is too large for one task is split into blocks,
and each task compares one tile (a pair of blocks).

Words are separated by ASCII whitespace, with A-Z lower-cased. Shingles are compared by their
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockpot.llm.batches import annotate, sanitize_text
from stockpot.llm.candidates import candidate_pools
from stockpot.llm.partenum import expected_signatures
from stockpot.llm.shingles import ShingleSets
from stockpot.operators.graphs import connected_components
from stockpot.operators.rows import join_skewed_narrow, prepare_key_filter
from stockpot.scratch import materialize_table

# Target block size in shingles, or in sets when the sets are small.
BLOCK_SHINGLES = 1 << 19
BLOCK_SETS = 768


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard similarity self-join over a table of documents.

    ``classes`` has one row per id: ``doc_id``, ``n_shingles``, the input row count ``n_rows``
    and ``class_id``, the lowest id with the same shingle set.
    """

    classes: DataFrame
    percent: int
    _pools: DataFrame
    _sets: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> JaccardJoin:
        """Match documents whose ``width``-word shingle sets are at least ``percent`` % similar.

        A text shorter than ``width`` words is a single shingle. Null and blank texts have no
        shingles and never match. Ids must be integers, and rows with the same id are treated as one
        document. Rows with a null id are dropped, as are all other columns.
        """
        if width < 1 or not 50 <= percent <= 100:
            raise ValueError("width must be positive, and percent from 50 to 100")
        doc_id = col(id_column).cast("bigint").alias("doc")
        texts = docs.select(doc_id, sanitize_text(text_column).alias("text")).where(
            "doc IS NOT NULL"
        )
        classes = _equivalence_classes(texts, width)

        duplicate_ids = classes.where("doc_id != class_id").select(
            col("doc_id").alias("doc")
        )
        totals = (
            classes.where("doc_id = class_id")
            .agg(count("*"), F.sum("n_shingles"))
            .first()
        )
        signatures = expected_signatures(totals[0], totals[1] or 0, percent)
        deduped = texts.join(prepare_key_filter(duplicate_ids), "doc", "left_anti")
        pools = materialize_table(
            candidate_pools(deduped, width, percent, signatures), "pools"
        )

        def encode_sets(batch: pa.Array) -> list:
            sets = ShingleSets.of_texts(batch, width)
            return [sets.sizes, sets.to_bytes()]

        candidates = texts.join(
            prepare_key_filter(pools.select("doc")), "doc", "left_semi"
        )
        sets = annotate(
            candidates, "text", encode_sets, "size bigint, shingles binary"
        ).drop("text")
        return cls(
            classes,
            percent,
            pools,
            materialize_table(sets.dropDuplicates(["doc"]), "sets"),
        )

    def pairs(self) -> DataFrame:
        """Return all pairs of similar classes, with ids ``a < b`` and their ``similarity``."""
        members = self._in_blocks(self._pools.withColumn("settled", lit(False)))
        matches = self._compare(
            members, _similar_pairs, "a bigint, b bigint, similarity double"
        )
        return matches.distinct()

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the lowest id in each connected component.

        An unmatched document gets its own id. The full edge list is never materialized: each tile
        returns one row per document, and documents that are already known to be connected are not
        compared again.
        """
        members = self._in_blocks(self._pools.withColumn("settled", lit(False)))
        members = materialize_table(members, "members")
        # Comparing every block with the first one fully resolves pools of up to two blocks.
        stars = self._stars(members.withColumn("open_blocks", lit(1)))
        large_pool_members = members.where("blocks > 2").select("pool", "doc")
        if not large_pool_members.isEmpty():
            remaining = _mark_settled(self._linkable(large_pool_members), stars)
            stars = stars.union(self._stars(self._in_blocks(remaining)))

        edges = stars.where("doc != centre").selectExpr("doc AS a", "centre AS b")
        labels = materialize_table(connected_components(edges), "components")
        min_ids = labels.groupBy("component").agg(F.min("node").alias("lowest"))
        component_ids = join_skewed_narrow(labels, min_ids, "component").selectExpr(
            "node AS class_id", "lowest"
        )
        return self.classes.join(component_ids, "class_id", "left").select(
            *self.classes.columns, coalesce("lowest", "class_id").alias("component_id")
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each ``(pool, doc, settled)`` row a ``block`` out of its pool's ``blocks``.

        Unsettled members are assigned to the first ``open_blocks`` blocks.
        """
        size = greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS))

        def count_blocks(condition: Column) -> Column:
            return ceil(F.sum(when(condition, size).otherwise(0)) / BLOCK_SHINGLES)

        settled = col("settled")
        doc_hash = xxhash64("doc")
        block_counts = (
            members.join(self._sets.select("doc", "size"), "doc")
            .groupBy("pool")
            .agg(
                count_blocks(~settled).alias("open_blocks"),
                count_blocks(settled).alias("closed"),
            )
        )
        block = when(settled, col("open_blocks") + pmod(doc_hash, "closed"))
        return join_skewed_narrow(members, block_counts, "pool").select(
            "pool",
            "doc",
            block.otherwise(pmod(doc_hash, "open_blocks")).alias("block"),
            "open_blocks",
            (col("open_blocks") + col("closed")).alias("blocks"),
        )

    def _compare(
        self,
        members: DataFrame,
        kernel: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each pair of blocks in a pool where at least one block is open."""
        block, percent = col("block"), self.percent
        n_other_blocks = when(block < col("open_blocks"), col("blocks"))
        other_blocks = sequence(
            lit(0), n_other_blocks.otherwise(col("open_blocks")) - 1
        )
        return (
            members.join(self._sets, "doc")
            .select(
                "pool", "doc", "block", "shingles", explode(other_blocks).alias("other")
            )
            .withColumns(
                {"low": least(block, "other"), "high": greatest(block, "other")}
            )
            .groupBy("pool", "low", "high")
            .applyInArrow(lambda tile: kernel(tile, percent), schema)
        )

    def _stars(self, members: DataFrame) -> DataFrame:
        stars = self._compare(
            members, _star_edges, "pool bigint, doc bigint, centre bigint"
        )
        return materialize_table(stars, "stars")

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune members with too many shingles unique within their pool to reach the threshold.

        This eliminates large pools of unrelated documents that only share a common passage.
        """
        shingles = expr(
            "transform(sequence(0, size - 1), i -> substr(shingles, int(8 * i + 1), 8))"
        )
        unmatchable = (
            members.join(self._sets, "doc")
            .select("pool", "doc", "size", explode(shingles).alias("shingle"))
            .groupBy("pool", "shingle")
            .agg(
                count("*").alias("sets"),
                F.min("doc").alias("doc"),
                F.min("size").alias("size"),
            )
            .where("sets = 1")
            .groupBy("pool", "doc", "size")
            .count()
            .where(100 * col("count") > (100 - self.percent) * col("size"))
        )
        return members.join(unmatchable, ["pool", "doc"], "left_anti")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep only the document with the lowest id in each near-duplicate cluster, unchanged.

    Rows sharing that id are deduplicated, and all rows with a null id are kept. ``options`` are
    passed to :meth:`JaccardJoin.of`.
    """
    components = JaccardJoin.of(docs, id_column=id_column, **options).components()

    def select_ids(condition: str) -> DataFrame:
        return prepare_key_filter(
            components.where(condition).select(col("doc_id").alias(id_column))
        )

    deduped = docs.join(
        select_ids("doc_id != component_id OR n_rows > 1"), id_column, "left_anti"
    )
    repeated_ids = select_ids("doc_id = component_id AND n_rows > 1")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            docs.join(repeated_ids, id_column, "left_semi").dropDuplicates([id_column])
        )
    return deduped.to(docs.schema)


def _equivalence_classes(texts: DataFrame, width: int) -> DataFrame:
    def hash_sets(batch: pa.Array) -> list:
        sets = ShingleSets.of_texts(batch, width)
        return [sets.sizes, sets.fingerprints()]

    fingerprinted = annotate(
        texts, "text", hash_sets, "n_shingles bigint, fingerprint binary"
    )
    by_id = fingerprinted.groupBy(col("doc").alias("doc_id")).agg(
        F.max(struct("n_shingles", "fingerprint")).alias("set"),
        count("*").alias("n_rows"),
    )
    fingerprints = materialize_table(
        by_id.select("doc_id", "set.*", "n_rows"), "fingerprints"
    )
    duplicates = (
        fingerprints.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
    )
    classes = join_skewed_narrow(
        fingerprints, duplicates, "fingerprint", "left"
    ).select(
        "doc_id", "n_shingles", "n_rows", coalesce("first", "doc_id").alias("class_id")
    )
    return materialize_table(classes, "classes")


def _mark_settled(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Flag members as ``settled`` if they are connected to their pool's most common centre."""
    star_sizes = stars.groupBy("pool", "centre").count()
    largest = star_sizes.groupBy("pool").agg(
        F.max(struct("count", "centre")).centre.alias("centre")
    )
    settled_members = join_skewed_narrow(stars, largest, ["pool", "centre"]).distinct()
    joined = members.join(settled_members, ["pool", "doc"], "left")
    return materialize_table(
        joined.select("pool", "doc", isnotnull("centre").alias("settled"))
    )


def _similar_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Return the document pairs in a tile that meet the similarity threshold."""
    tile = tile.sort_by("doc")
    a, b, similarity = ShingleSets.from_bytes(
        tile["shingles"].to_pylist()
    ).similar_pairs(percent)
    return pa.table(
        {"a": tile["doc"].take(a), "b": tile["doc"].take(b), "similarity": similarity}
    )


def _star_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Map each matched document to the ``centre`` of its connected component within the tile.

    Centres are chosen from the lower block where possible, so that tiles sharing a block agree.
    """
    tile = tile.sort_by([("block", "ascending"), ("doc", "ascending")])
    a, b, _ = ShingleSets.from_bytes(tile["shingles"].to_pylist()).similar_pairs(
        percent
    )
    centres = np.arange(len(tile))
    while len(a):
        np.minimum.at(centres, np.maximum(a, b), np.minimum(a, b))
        while (centres != centres[centres]).any():
            centres = centres[centres]
        unmerged = centres[a] != centres[b]
        a, b = centres[a[unmerged]], centres[b[unmerged]]
    stars = tile.select(["pool", "doc"]).append_column(
        "centre", tile["doc"].take(centres)
    )
    return stars.filter(np.bincount(centres)[centres] > 1)
