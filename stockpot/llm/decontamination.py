"""Benchmark decontamination of a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is looked up in every shard by binary search, and each occurrence is
extended to its longest exact match (Lee et al., "Deduplicating training data makes language
models better", 2022). The benchmark is sent to the executors in blocks of bounded size.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from stockpot.llm.arrays import counts_to_offsets, concat_ranges, struct_lists
from stockpot.llm.batches import annotate, temp_column_name, sanitize_text
from stockpot.llm.suffix_arrays import SuffixArray
from stockpot.llm.words import ALPHANUMERIC_LOWER_TABLE, TokenizedTexts
from stockpot.operators.ordered import OrderedGroups
from stockpot.operators.rows import join_skewed, union_all
from stockpot.scratch import materialize_table

BLOCK_BYTES = 8 << 20

_OCCURRENCES_PER_STEP = 1 << 20
_NOT_IN_SHARD = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    *,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``(item_id, text)`` rows of ``benchmark``.

    ``matches`` lists, in document order, the maximal word sequences shared with an item that have
    at least ``window`` words or cover the whole item. Each has a ``doc_start``, ``length``,
    ``item_id`` and ``item_start``; positions are zero-based word offsets. ``n_hit`` counts how many
    of the document's ``n_words`` are covered by a match. The document is ``contaminated`` if
    ``n_hit`` is positive and at least ``percent`` percent of ``n_words``.

    Null and empty documents and items have no words and never match. Duplicate items count once,
    and items with a null id are still matched. A benchmark larger than ``block_bytes`` takes one
    pass over the corpus per block, with the same result.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<doc_start bigint, length bigint, item_id {id_type}, item_start bigint>"
    )

    def search_block(df: DataFrame, items: pa.Table) -> DataFrame:
        item_words = TokenizedTexts.split(
            items["text"].combine_chunks(), ALPHANUMERIC_LOWER_TABLE
        )
        kernel = partial(
            _search_shard, item_words, items["item_id"].combine_chunks(), window
        )
        return annotate(
            df, text_column, kernel, f"n_words bigint, matches array<{match_type}>"
        )

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    annotated = search_block(docs, next(blocks))
    digest = sha2(sanitize_text(text_column), 256)
    hits = (
        search_block(docs, items).select(digest.alias("digest"), "matches")
        for items in blocks
    )
    if extra_matches := [
        materialize_table(df.where(F.size("matches") > 0)) for df in hits
    ]:
        annotated = _add_matches(annotated, digest, union_all(extra_matches))

    annotated = annotated.withColumn("matches", sort_array("matches"))
    n_hit = col("n_hit")
    return annotated.withColumn("n_hit", _covered_words(col("matches"))).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    wrapped = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    annotated = find_contamination(wrapped, benchmark, **options)
    return annotated.where("NOT contaminated").select("row.*")


def longest_matches(annotated: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return the longest match and the match count for each leaked benchmark item.

    Expects the output of :func:`find_contamination`. Ties are broken by lowest document id, then
    by earliest position in the document.
    """
    matches = annotated.select(col(id_column).alias("doc_id"), inline("matches"))
    fields = ["length", "doc_id", "doc_start", "item_start"]
    longest = F.min(struct(-col("length"), *fields)).alias("longest")
    items = matches.groupBy("item_id").agg(longest, count("*").alias("n_matches"))
    return items.select("item_id", *(f"longest.{name}" for name in fields), "n_matches")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items as one or more tables of at most ``block_bytes`` plus one item."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).where(
        "text != ''"
    )
    size = octet_length("text")
    total_bytes = items.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.distinct().toArrow()
        return
    ordered = OrderedGroups.of(items.distinct(), [], items.columns).preceding(
        before=(F.sum, size)
    )
    block = floor(zeroifnull("before") / block_bytes)
    for block_id in range(ordered.rows.agg(F.max(block)).first()[0] + 1):
        yield ordered.rows.where(block == block_id).select(items.columns).toArrow()


def _add_matches(
    annotated: DataFrame, digest: Column, extra_matches: DataFrame
) -> DataFrame:
    """Append ``extra_matches`` to each document's matches, joining on the text digest."""
    join_key = temp_column_name("digest")
    extra_column = temp_column_name("matches")
    by_digest = extra_matches.distinct().groupBy(col("digest").alias(join_key))
    match_lists = by_digest.agg(flatten(collect_list("matches")).alias(extra_column))
    joined = join_skewed(
        annotated.withColumn(join_key, digest), match_lists, join_key, "left"
    )
    matches = concat("matches", coalesce(extra_column, array()))
    return joined.withColumn("matches", matches).drop(join_key, extra_column)


def _covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.doc_start + match["length"])
        words = acc.words + end - greatest(acc.end, match.doc_start)
        return struct(words.alias("words"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_interval
    ).words


def _search_shard(
    items: TokenizedTexts, item_ids: pa.Array, window: int, texts: pa.Array
) -> list:
    """Return the word count and the benchmark matches for each text in a shard."""
    words = TokenizedTexts.split(texts, ALPHANUMERIC_LOWER_TABLE)
    # End each document and item with a sentinel that never matches, so no match crosses a boundary.
    sentinels = len(words.vocabulary) + np.arange(len(texts))
    shard = SuffixArray.build(np.insert(words.ids, words.offsets[1:], sentinels))
    vocab_map = (
        pc.index_in(items.vocabulary, words.vocabulary)
        .fill_null(_NOT_IN_SHARD)
        .to_numpy()
    )
    patterns = np.insert(vocab_map[items.ids], items.offsets[1:], _NOT_IN_SHARD)
    doc_starts = words.offsets[:-1] + np.arange(len(texts))
    item_starts = items.offsets[:-1] + np.arange(len(item_ids))

    min_lengths = np.clip(items.counts, 1, window)
    counts = items.counts - min_lengths + 1
    hits = _maximal_matches(
        shard,
        patterns,
        concat_ranges(item_starts, counts),
        np.repeat(min_lengths, counts),
    )
    position, suffix, length = hits[:, np.argsort(hits[0])]
    doc_idx = np.searchsorted(doc_starts, position, side="right") - 1
    item_idx = np.searchsorted(item_starts, suffix, side="right") - 1
    matches = struct_lists(
        doc_idx,
        len(texts),
        doc_start=position - doc_starts[doc_idx],
        length=length,
        item_id=item_ids.take(item_idx),
        item_start=suffix - item_starts[item_idx],
    )
    return [words.counts, matches]


def _maximal_matches(
    shard: SuffixArray,
    patterns: np.ndarray,
    suffixes: np.ndarray,
    min_lengths: np.ndarray,
) -> np.ndarray:
    """Find each suffix's matches of at least ``min_lengths`` words that extend no further.

    Returns three rows: the position in the shard, the position in ``patterns`` and the length.
    """
    low, high = shard.find(patterns, suffixes, min_lengths)
    counts = high - low
    splits = (
        np.flatnonzero(np.diff(counts_to_offsets(counts)[:-1] // _OCCURRENCES_PER_STEP))
        + 1
    )
    matches = []
    for batch in np.split(np.arange(len(suffixes)), splits):
        position = shard.order[concat_ranges(low[batch], counts[batch])]
        suffix_idx = np.repeat(batch, counts[batch])
        # A match that extends one word to the left is reported by the suffix that starts there.
        is_left_maximal = (
            shard.symbols[position - 1] != patterns[suffixes[suffix_idx] - 1]
        )
        position = position[is_left_maximal]
        suffix_idx = suffix_idx[is_left_maximal]
        suffix = suffixes[suffix_idx]
        length = min_lengths[suffix_idx]
        active = np.arange(len(position))
        while len(active):
            offset = length[active]
            is_match = (
                shard.symbols[position[active] + offset]
                == patterns[suffix[active] + offset]
            )
            active = active[is_match]
            length[active] += 1
        matches.append(np.stack((position, suffix, length)))
    return np.concatenate(matches, axis=1)
