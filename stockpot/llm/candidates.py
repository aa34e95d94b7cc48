"""Group documents into candidate pools by PartEnum signature. Every similar pair shares a pool."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, desc, xxhash64

from stockpot.llm import partenum
from stockpot.llm.arrays import hash_to_bucket, splitmix64, run_starts
from stockpot.llm.batches import chunks
from stockpot.llm.shingles import ShingleSets
from stockpot.operators.rows import join_skewed_narrow
from stockpot.scratch import materialize_table

SIGNATURES_PER_SHARD = 1 << 20

_PACKET_SCHEMA = (
    "shard bigint, signature array<bigint>, doc array<bigint>, slack array<int>"
)


def candidate_pools(
    texts: DataFrame, width: int, percent: int, estimated_signatures: float
) -> DataFrame:
    """Return ``(pool, doc)`` assignments for ``(doc, text)`` rows with distinct shingle sets.

    ``estimated_signatures`` is the approximate total signature count. Most documents are not
    assigned to any pool.
    """
    shards = int(estimated_signatures // SIGNATURES_PER_SHARD) + 1
    build_packets = partial(
        _signature_packets, width=width, percent=percent, shards=shards
    )
    # Packets depend on which rows share a chunk, so sort to keep task retries deterministic.
    shared_signatures = (
        texts.sortWithinPartitions("doc")
        .mapInArrow(build_packets, _PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_shared_signatures, "signature bigint, doc bigint, slack int")
    )
    return _merge_buckets(
        _pruned_buckets(materialize_table(shared_signatures, "signatures"))
    )


def _signature_packets(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's signatures and pack them into one row (packet) per shard.

    A signature that repeats within a chunk is flagged as shared in its lowest bit. Only its first
    occurrence is sharded by signature alone; the rest are salted with the document id so that hot
    signatures do not cause skew.
    """
    for batch in batches:
        for chunk in chunks(batch["text"]):
            signatures = partenum.signatures(
                ShingleSets.of_texts(batch["text"][chunk], width), percent
            )
            order = np.argsort(signatures.values)
            values = signatures.values[order].view(np.int64) & ~1
            row_indices = signatures.owners[order]
            slacks = signatures.slacks[order].astype(np.int32)
            doc_ids = batch["doc"][chunk].to_numpy()[row_indices]
            is_first = run_starts(values)
            is_shared = ~(is_first & np.roll(is_first, -1))
            shard_ids = (
                hash_to_bucket(
                    splitmix64(np.where(is_first, values, values + doc_ids)), 62
                )
                % shards
            )

            # Keep each document's entries contiguous within a packet so that ids compress well.
            order = np.argsort(shard_ids * len(batch) + row_indices)
            starts = np.flatnonzero(run_starts(shard_ids[order]))
            offsets = np.append(starts, len(order)).astype(np.int32)
            columns = {"signature": values | is_shared, "doc": doc_ids, "slack": slacks}
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, col[order])
                for name, col in columns.items()
            }
            yield pa.record_batch({"shard": shard_ids[order][starts], **list_arrays})


def _shared_signatures(packets: pa.Table) -> pa.Table:
    """Unpack a shard's packets and keep the signatures shared by multiple documents."""
    flagged, doc_ids, slacks = (
        pc.list_flatten(packets[name]).to_numpy()
        for name in ("signature", "doc", "slack")
    )
    order = np.argsort(flagged)
    is_first = run_starts(flagged[order] & ~1)
    shared_idx = order[~(is_first & np.roll(is_first, -1)) | (flagged[order] & 1 == 1)]
    return pa.table(
        {
            "signature": flagged[shared_idx] & ~1,
            "doc": doc_ids[shared_idx],
            "slack": slacks[shared_idx],
        }
    )


def _pruned_buckets(shared_signatures: DataFrame) -> DataFrame:
    """Return ``(bucket, doc)`` rows, pruning each document's largest buckets up to its slack.

    A bucket is the set of documents that share a signature. Signatures with identical document sets
    map to one bucket, which collapses the hundreds shared by a near-duplicate pair into one row per
    document.
    """
    bucket_id = xxhash64(F.min("doc"), bit_xor(xxhash64("doc"))).alias("bucket")
    buckets = shared_signatures.groupBy("signature").agg(
        count("*").alias("members"), bucket_id
    )
    memberships = (
        join_skewed_narrow(shared_signatures, buckets, "signature")
        .groupBy("doc", "slack", "members", "bucket")
        .agg(count("*").alias("signatures"))
    )
    largest_first = Window.partitionBy("doc", "slack").orderBy(
        desc("members"), "bucket"
    )
    running_totals = memberships.withColumn(
        "spent", F.sum("signatures").over(largest_first)
    )
    return materialize_table(
        running_totals.where("spent > slack").select("bucket", "doc"), "buckets"
    )


def _merge_buckets(memberships: DataFrame) -> DataFrame:
    """Merge overlapping buckets into pools to avoid shuffling a shingle set once per bucket.

    A bucket's pool id is the lowest document id that shares a bucket with any of its members.
    """
    representatives = (
        memberships.groupBy("bucket")
        .agg(F.min("doc").alias("leader"), F.max("doc").alias("last"))
        .where("leader < last")
    )
    min_neighbour = F.min("leader").over(Window.partitionBy("doc")).alias("lowest")
    labelled = join_skewed_narrow(memberships, representatives, "bucket").select(
        "bucket", "doc", min_neighbour
    )
    labelled = materialize_table(labelled, "buckets")
    pools = labelled.groupBy("bucket").agg(F.min("lowest").alias("pool"))
    return (
        join_skewed_narrow(labelled, pools, "bucket").select("pool", "doc").distinct()
    )
