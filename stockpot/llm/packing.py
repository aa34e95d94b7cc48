"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

A document is split only if it is longer than a sequence, into full windows plus a remainder. The
pieces are placed in decreasing order of length, each into the open window with the least remaining
capacity that fits it (Ding et al., "Fewer truncations improve language modeling", 2024).

Pieces are hash-partitioned into groups of bounded size, which are packed independently. A group
fills thousands of windows, so this adds almost no padding, and the tokens are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from stockpot.llm.arrays import counts_to_offsets, offsets_to_segment_ids, concat_ranges
from stockpot.llm.batches import chunks, limit_arrow_batches, sanitize_text
from stockpot.llm.tokenizing import TOKEN_TYPE, Vocabulary

GROUP_TEXT_BYTES = 16 << 20

_PIECE = "start bigint, length bigint, doc_tokens bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_text_bytes: int = GROUP_TEXT_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``.
    A piece holds ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian
    32-bit integers. It is placed at ``offset`` in sequence ``sequence_id``; sequence ids are unique
    but not consecutive.

    A null or empty text is encoded as ``end_id`` alone. Every row is packed, including rows with
    null or duplicate ids. The id is returned as ``doc_id`` and other columns are dropped. Pieces of
    equal length are ordered by id and start, so the result does not depend on partitioning.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    n_groups = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // group_text_bytes + 1
    piece_schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE}"
    split_docs = partial(
        _tokenize_and_split, vocabulary=vocabulary, end_id=end_id, window=window
    )

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.drop_columns(["group", "repeat"]).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        window_ids, offsets = best_fit(pieces["length"].to_numpy(), window)
        pieces = pieces.append_column(
            "sequence_id", [window_ids * n_groups + key[0].as_py()]
        )
        return pieces.append_column("offset", [offsets])

    # Sort for a deterministic row order, so a retried task sends duplicate rows to the same groups.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(split_docs, f"{piece_schema}, repeat bigint")
        .withColumn("group", pmod(xxhash64("doc_id", "start", "repeat"), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, f"{piece_schema}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, ready for a data loader.

    ``ids`` is padded to ``window`` with ``padding`` copies of ``pad_id``, unless the sequence's
    ``length`` is a power of two. ``doc_ids`` and ``offsets`` mark where attention must be reset.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "placed"
    )
    length = col("length")
    padding = when(bit_count(length) == 1, 0).otherwise(window - length)
    pad_hex = lit(np.array(pad_id, TOKEN_TYPE).tobytes().hex())
    tokens = aggregate("placed.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        concat(tokens, unhex(repeat(pad_hex, padding.cast("int")))).alias("ids"),
        "length",
        padding.alias("padding"),
        col("placed.doc_id").alias("doc_ids"),
        col("placed.offset").alias("offsets"),
    )


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, in order, to its best-fit window and return the window ids and offsets."""
    open_windows, n_windows = _OpenWindows(window), 0
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx, length in enumerate(lengths.tolist()):
        if capacity := open_windows.tightest_room(length):
            window_id = open_windows.take(capacity)
        else:
            window_id = n_windows
            capacity = window
            n_windows = n_windows + 1
        window_ids[piece_idx], offsets[piece_idx] = window_id, window - capacity
        if capacity > length:
            open_windows.put(window_id, capacity - length)
    return window_ids, offsets


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents. ``repeat`` distinguishes rows with the same id in a chunk."""
    encode = vocabulary.encoder()
    for docs in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        ids, offsets = encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // window)
        doc_idx = offsets_to_segment_ids(counts_to_offsets(piece_counts))
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
        lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
        byte_offsets = (counts_to_offsets(lengths) * TOKEN_TYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        rank, min_rank = (
            pc.rank(docs["doc_id"], tiebreaker=t).to_numpy() for t in ("first", "min")
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                "repeat": (rank - min_rank).astype(np.int64)[doc_idx],
            }
        )


class _OpenWindows:
    """Open windows indexed by remaining capacity, using a segment tree with a leaf per capacity.

    A leaf stores its capacity if any window has exactly that much remaining, and 0 otherwise. Each
    internal node stores the maximum of its two children.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def tightest_room(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if there is none."""
        if self._tree[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def put(self, window_id: int, capacity: int) -> None:
        self._by_room.setdefault(capacity, []).append(window_id)
        self._update(capacity)

    def take(self, capacity: int) -> int:
        window_id = self._by_room[capacity].pop()
        self._update(capacity)
        return window_id

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._by_room[capacity] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
