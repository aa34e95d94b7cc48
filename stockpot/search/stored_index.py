"""An on-disk search index that ingestion appends to and searches query directly.

Each append creates an immutable segment of four tables:

* ``terms`` holds the segment's per-term statistics and each term's stable id (``number``).
* ``profiles`` holds each distinct title and ingredient list, pre-aggregated and encoded as term ids.
* ``postings`` holds the same entries sorted by term, so small lookups read only the terms they need.
* ``members`` maps documents to profiles.

Term ids are assigned on first appearance, most frequent first, so a higher id means a rarer term.
Only counts are stored. Weights are derived at query time, so scores always match a full rebuild.
To compact many small segments into one, reindex the catalog into a new directory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from stockpot.functions.fingerprints import fingerprint
from stockpot.operators.overlap import TermSets
from stockpot.scratch import materialize, materialize_table, short_lived_tables
from stockpot.search import bm25
from stockpot.search.index import field_statistics, build_profile_postings, query_terms
from stockpot.sources import files
from stockpot.sources.weekly import Batch

# Maximum number of query terms to read from the postings. Above this, a profile scan is cheaper.
POSTINGS_TERMS = 200

# Maximum number of query terms to inline as a filter that drops other terms from the profile scan.
SCAN_FILTER_TERMS = 10_000

_PROFILE_COLUMNS = ("profile", "copies", *bm25.TIE_BREAKERS)
_ENTRY_COLUMNS = ("number", "field", "tf", "dl")

_SCHEMAS = {
    "terms": (
        "field string, term string, number bigint, is_new boolean, df bigint, total_tf bigint, "
        "first_in bigint, most_tf bigint, least_dl bigint"
    ),
    "profiles": (
        "profile binary, copies bigint, id int, doc_key string, "
        "entries array<struct<number: bigint, field: string, tf: bigint, dl: bigint>>"
    ),
    "postings": (
        "profile binary, copies bigint, id int, doc_key string, "
        "number bigint, field string, tf bigint, dl bigint"
    ),
    "members": "profile binary, id int, doc_key string",
}


@dataclass(frozen=True)
class StoredIndex:
    """A search index stored at ``path``. Supports a single writer and concurrent readers."""

    spark: SparkSession
    path: str

    def segments(self) -> list[str]:
        """List the committed segment names, oldest first. The list is empty for a new index."""
        return files.list_names(self.spark, self.path)

    @property
    def members(self) -> DataFrame:
        """``profile``, ``id`` and ``doc_key`` of every indexed document."""
        return self._read("members", self.segments())

    def catch_up(self, documents: DataFrame) -> None:
        """Backfill the index with any catalog ``documents`` that are missing from it."""
        with short_lived_tables(self.spark):
            self.add(
                Batch.of(documents.select(*bm25.TIE_BREAKERS, *bm25.QUERY_CLAUSES))
            )

    def add(self, batch: Batch) -> None:
        """Index the batch's new documents. Idempotent: replaying a batch writes no files."""
        segments = self.segments()
        documents = batch.missing_from(
            self._read("members", segments) if segments else None
        )
        if documents is None:
            return
        profile = fingerprint(lit(len(segments)), *bm25.QUERY_CLAUSES).alias("profile")
        segment_path = f"{self.path}/segment-{len(segments):012d}"
        with short_lived_tables(self.spark), files.new_folder(
            self.spark, segment_path
        ) as staging_dir:

            def write_and_reload(table: str, df: DataFrame) -> DataFrame:
                df.write.parquet(f"{staging_dir}/{table}")
                return self.spark.read.schema(_SCHEMAS[table]).parquet(
                    f"{staging_dir}/{table}"
                )

            write_and_reload("members", documents.select(profile, *bm25.TIE_BREAKERS))
            postings = materialize_table(
                build_profile_postings(documents, profile), "postings"
            )
            terms = write_and_reload(
                "terms", _assign_term_ids(postings, self._read("terms", segments))
            )
            encoded = postings.join(terms, ["field", "term"]).select(
                *_PROFILE_COLUMNS, *_ENTRY_COLUMNS
            )
            # A profile's entries are still colocated here, so they are aggregated before the shuffle.
            profiles = write_and_reload("profiles", _group_by_profile(encoded))
            entries = profiles.select(*_PROFILE_COLUMNS, inline("entries"))
            # Include the profile in the sort key to spread very frequent terms across many files.
            write_and_reload("postings", entries.sort("number", "profile"))

    def look_up(self, queries: DataFrame) -> TermSets:
        """Look up queries like :meth:`SearchIndex.look_up`, without regrouping the whole index."""
        segments = self.segments()
        terms = self._read("terms", segments)
        doc_count, avgdl = field_statistics(
            terms.groupBy("field").sum("first_in", "total_tf")
        )
        query_terms_df = materialize_table(query_terms(queries, ["query"]), "asked")
        term_stats = (
            terms.join(query_terms_df, ["field", "term"], "left_semi")
            .groupBy("field", "term", "number")
            .agg(
                *map(
                    expr, ("sum(df) AS df", "max(most_tf) AS tf", "min(least_dl) AS dl")
                )
            )
        )
        field = col("field")
        weight = col("qtf") * bm25.idf(col("df"), doc_count(field))
        gain = weight * bm25.saturation(col("tf"), col("dl"), avgdl(field))
        entries = collect_list(
            struct("number", weight.alias("weight"), gain.alias("gain"))
        )
        left = materialize(
            query_terms_df.join(term_stats, ["field", "term"])
            .groupBy("query")
            .agg(sort_array(entries, asc=False).alias("entries"))
            .select("query", "entries.number", "entries.weight", "entries.gain")
            .toDF("query", "left_terms", "left_weights", "left_gains")
        )

        def compute_saturation(entry: Column) -> Column:
            return bm25.saturation(entry.tf, entry.dl, avgdl(entry.field))

        pruned_profiles = self._reduced_profiles(left, segments)
        profiles = (
            self._read("profiles", segments)
            if pruned_profiles is None
            else pruned_profiles
        )
        right = profiles.withColumns(
            {
                "right_terms": col("entries.number"),
                "right_weights": transform("entries", compute_saturation),
            }
        )
        band_cache = self._banded(tuple(segments)) if pruned_profiles is None else None
        return TermSets(left, right.drop("entries"), banded=band_cache)

    def _banded(self, segments: tuple[str, ...]) -> list:
        """Return the band cache for all profiles. New segments change weights and invalidate it."""
        if segments not in self._kept:
            self._kept.clear()
        return self._kept.setdefault(segments, [])

    @cached_property
    def _kept(self) -> dict[tuple[str, ...], list]:
        return {}

    def _reduced_profiles(
        self, left: DataFrame, segments: list[str]
    ) -> DataFrame | None:
        """Return the profiles pruned to the query terms, or None if there are too many terms."""
        term_id_rows = (
            left.select(explode("left_terms")).distinct().take(SCAN_FILTER_TERMS + 1)
        )
        if len(term_id_rows) > SCAN_FILTER_TERMS:
            return None
        term_ids_sql = ", ".join(f"{term_id}L" for (term_id,) in term_id_rows) or "NULL"
        if len(term_id_rows) <= POSTINGS_TERMS:
            postings = self._read("postings", segments).where(
                f"number IN ({term_ids_sql})"
            )
            return materialize(_group_by_profile(postings))
        entries = expr(f"filter(entries, entry -> entry.number IN ({term_ids_sql}))")
        profiles = self._read("profiles", segments).withColumn("entries", entries)
        return materialize(profiles.where("size(entries) > 0"))

    def _read(self, table: str, segments: list[str]) -> DataFrame:
        if not segments:
            return files.create_empty_df(self.spark, _SCHEMAS[table])
        paths = (f"{self.path}/{segment}/{table}" for segment in segments)
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)


def _assign_term_ids(postings: DataFrame, existing_terms: DataFrame) -> DataFrame:
    """Build a segment's ``terms`` table. Existing terms keep their ids; new terms get higher ones."""
    copies = col("copies")
    is_new = isnull("number")
    next_id = zeroifnull(existing_terms.agg(F.max("number") + 1).scalar())
    term_id = coalesce("number", next_id + monotonically_increasing_id())
    return (
        postings.groupBy("field", "term")
        .agg(
            F.sum(copies).alias("df"),
            F.sum(copies * col("tf")).alias("total_tf"),
            F.sum(copies * col("is_first").cast("int")).alias("first_in"),
            F.max("tf").alias("most_tf"),
            F.min("dl").alias("least_dl"),
        )
        .join(
            existing_terms.where("is_new").select("field", "term", "number"),
            ["field", "term"],
            "left",
        )
        .orderBy(desc("df"), "field", "term")
        .withColumns({"is_new": is_new, "number": term_id})
    )


def _group_by_profile(postings: DataFrame) -> DataFrame:
    """Collect each profile's postings into an ``entries`` array, rarest term first."""
    entries = sort_array(collect_list(struct(*_ENTRY_COLUMNS)), asc=False)
    return postings.groupBy(*_PROFILE_COLUMNS).agg(entries.alias("entries"))
