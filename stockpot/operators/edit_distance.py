"""Fuzzy join of words within a small Levenshtein distance, without an all-pairs comparison.

Two short words within distance d can be made equal by deleting up to d characters from each, so
they are joined on their deletion variants. Long words have too many variants, so one of the two is
split into three segments instead, of which two edits leave at least one intact (Li et al.,
"Pass-Join", 2011). Both methods find every matching pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stockpot.scratch import materialize_table

MAX_DISTANCE = 2

# Approximate number of known words sharing a segment that one task compares a word against.
WORDS_PER_TILE = 256

# Known words longer than this are indexed by segment instead of by deletion variant.
_LONG_WORD_LENGTH = 18
_NUM_SEGMENTS = MAX_DISTANCE + 1


def join_by_edit_distance(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each ``word`` to every ``known`` word within its ``max_distance``, which is 1 or 2.

    Words must be unique in each input. Returns the input columns and ``distance``, in code points.
    """
    length = F.length("word")
    probes = _generate_deletion_variants(
        words.where(length <= _LONG_WORD_LENGTH + MAX_DISTANCE), "word", "max_distance"
    )
    is_long = F.length("known") > _LONG_WORD_LENGTH
    index = _generate_deletion_variants(
        vocabulary.where(~is_long), "known", str(MAX_DISTANCE)
    )
    long_probes, long_index = _tiled(
        _generate_probe_segments(
            words.where(length > _LONG_WORD_LENGTH - MAX_DISTANCE)
        ),
        _generate_index_segments(vocabulary.where(is_long)),
    )
    return (
        probes.unionByName(long_probes)
        .hint("merge")
        .join(index.unionByName(long_index), "variant")
        .withColumn(
            "distance", levenshtein("word", "known", MAX_DISTANCE).cast("bigint")
        )
        .where(col("distance").between(0, col("max_distance")))
        .drop("variant")
        .distinct()
    )


def _tiled(probes: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt skewed segment keys: split their index rows into tiles and replicate probes to each."""
    num_tiles = ceil(count("*") / WORDS_PER_TILE).alias("tiles")
    skewed_keys = materialize_table(
        index.groupBy("variant").agg(num_tiles).where("tiles > 1")
    )

    def salt_join_key(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            rows.join(skewed_keys, "variant", "left")
            .fillna(1, "tiles")
            .withColumn("tile", salt)
        )
        return salted.withColumn("variant", xxhash64("variant", "tile")).select(
            rows.columns
        )

    all_salts = explode(sequence(lit(1), "tiles"))
    return salt_join_key(probes, all_salts), salt_join_key(
        index, pmod(xxhash64("known"), "tiles") + 1
    )


def _generate_deletion_variants(
    rows: DataFrame, word: str, max_deletions: str
) -> DataFrame:
    """Hash each variant with up to two deletions, the later first. Position 0 deletes nothing."""
    first_deletion = f"IF(later = 0, {word}, overlay({word}, '', later, 1))"
    variant = (
        f"IF(earlier = 0, {first_deletion}, overlay({first_deletion}, '', earlier, 1))"
    )
    max_earlier_pos = f"IF({max_deletions} > 1, greatest(later - 1, 0), 0)"
    return (
        rows.selectExpr("*", f"explode(sequence(0, length({word}))) AS later")
        .selectExpr("*", f"explode(sequence(0, {max_earlier_pos})) AS earlier")
        .selectExpr(*rows.columns, f"xxhash64({variant}) AS variant")
    )


def _generate_index_segments(vocabulary: DataFrame) -> DataFrame:
    with_offsets = vocabulary.withColumns(
        {"known_length": F.length("known"), "shift": lit(0)}
    )
    return _split_into_segments(with_offsets, "known")


def _generate_probe_segments(words: DataFrame) -> DataFrame:
    """Generate segment keys for every length and shift that a matching word could have."""
    offsets = sequence(lit(-MAX_DISTANCE), lit(MAX_DISTANCE))
    with_offsets = (
        words.withColumn("known_length", explode(offsets))
        .withColumn("known_length", col("known_length") + F.length("word"))
        .withColumn("shift", explode(offsets))
    )
    return _split_into_segments(with_offsets, "word")


def _split_into_segments(rows: DataFrame, word: str) -> DataFrame:
    start = f"int(known_length * piece div {_NUM_SEGMENTS})"
    end = f"int(known_length * (piece + 1) div {_NUM_SEGMENTS})"
    segment = expr(f"substring({word}, {start} + shift + 1, {end} - {start})")
    return (
        rows.withColumn("piece", explode(sequence(lit(0), lit(_NUM_SEGMENTS - 1))))
        .withColumn("variant", xxhash64("known_length", "piece", segment))
        .drop("known_length", "shift", "piece")
    )
