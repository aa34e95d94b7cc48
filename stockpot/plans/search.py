"""Queries that index the catalog and search it for every request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull, posexplode

from stockpot.catalog.versions import current_recipes
from stockpot.functions.names import grocery_items
from stockpot.functions.text import field_text, shares_token
from stockpot.ingest.job import rescan_into_catalog
from stockpot.pantry.cooking import rerank_by_missing_ingredients
from stockpot.plans.workspace import Workspace
from stockpot.search import candidates, postings, ranking, review
from stockpot.search.as_of import find_best_matches_as_of
from stockpot.search.index import SearchIndex
from stockpot.search.limits import find_best_matches_within_limits
from stockpot.search.phrases import find_top_phrase_matches
from stockpot.search.ranking import HIT_COLUMNS
from stockpot.search.spelling import suggest_spellings
from stockpot.sources.tables import Tables


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document's text fields, preserving token order."""
    documents = Tables(spark, data_dir).read_spread("recipe_docs")
    return postings.tokenize_fields(documents, ["doc_key"], postings.recipe_texts())


def postings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog's inverted index and read it back."""
    store = postings.PostingsStore(
        spark, Workspace.new(spark, "index").path("postings")
    )
    store.add(Tables(spark, data_dir).read_spread("recipe_docs"), batch=0)
    return store.read()


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking statistics for each text field and term."""
    index = postings.postings(Tables(spark, data_dir).read_spread("recipe_docs"))
    return postings.compute_term_statistics(postings.aggregate_term_totals(index))


def grocery_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's grocery text into one row per item, with its position."""
    items = posexplode(grocery_items("groceries")).alias("pos", "item")
    exploded = Tables(spark, data_dir).requests.select("request_id", items)
    return exploded.withColumn("pos", col("pos").cast("bigint"))


def text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag token overlap of each check's groceries with its document's title and ingredients."""
    tables = Tables(spark, data_dir)
    grocery_text = array_join("have", " ")
    return tables.checks.join(tables.documents, "doc_key").select(
        "check_id",
        shares_token(grocery_text, field_text("title")).alias("in_title"),
        shares_token(grocery_text, field_text("ingredients")).alias("in_ingredients"),
    )


def relevance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checked document's BM25 score, using the check's groceries as the query."""
    tables = Tables(spark, data_dir)
    pairs = tables.checks.selectExpr(
        "check_id", "doc_key", "array_join(have, ',') AS groceries", "'' AS meal_type"
    )
    return review.score_pairs(pairs, "check_id", SearchIndex.build(tables.documents))


def candidate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching documents for each request and query term."""
    return candidates.count_clause_matches(*_load_requests_and_index(spark, data_dir))


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each request matches by title, by ingredients and overall."""
    return candidates.count_hits(*_load_requests_and_index(spark, data_dir))


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, title and score of the best recipe for each request that has a hit."""
    top_hits = ranking.find_top_hits(*_load_requests_and_index(spark, data_dir), k=1)
    titles = Tables(spark, data_dir).documents.select("doc_key", "title")
    return top_hits.join(titles, "doc_key").select("request_id", "id", "title", "score")


def search_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's best match and reply text, or the no-match notice."""
    tables = Tables(spark, data_dir)
    replies = ranking.answer_requests(tables.requests, tables.documents)
    return replies.select("request_id", *HIT_COLUMNS, "reply")


def match_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bot reply per request, addressed to its user, using a stored index."""
    tables = Tables(spark, data_dir)
    index = Workspace.new(spark, "outbox").index
    index.catch_up(tables.documents)
    replies = ranking.answer_requests(tables.requests, tables.documents, index)
    return replies.select(
        "request_id", "user_id", isnotnull("id").alias("matched"), "reply"
    )


def search_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant documents for each request."""
    hits = ranking.find_top_hits(*_load_requests_and_index(spark, data_dir))
    return hits.select("request_id", "rank", *HIT_COLUMNS)


def search_top_hits_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top ten documents for each request, trading some recall for speed."""
    hits = ranking.find_approx_top_hits(*_load_requests_and_index(spark, data_dir))
    return hits.select("request_id", "rank", *HIT_COLUMNS)


def search_distinct_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five distinct recipes for each request."""
    hits = ranking.find_top_recipes(*_load_requests_and_index(spark, data_dir))
    return hits.select("request_id", "rank", "id", "doc_key", "score", "copies_hit")


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's best match in the catalog as of the request time."""
    matches = find_best_matches_as_of(*_load_requests_and_index(spark, data_dir))
    return matches.select("request_id", "visible_docs", *HIT_COLUMNS)


def search_with_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's best match that satisfies its diet and prep time constraints."""
    tables = Tables(spark, data_dir)
    requests, index = _load_requests_and_index(spark, data_dir)
    matches = find_best_matches_within_limits(
        requests, index, tables.diet_rules, tables.labels
    )
    return matches.select("request_id", *HIT_COLUMNS)


def search_whole_groceries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five recipes with the most phrase matches for each request's groceries."""
    tables = Tables(spark, data_dir)
    return find_top_phrase_matches(
        tables.requests, current_recipes(tables.documents, "ingredients")
    )


def search_pantry_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each request's top ten hits by fewest missing ingredients."""
    hits = ranking.find_top_hits(*_load_requests_and_index(spark, data_dir))
    return rerank_by_missing_ingredients(hits, Tables(spark, data_dir).documents)


def search_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the score of each request's best match by term."""
    return review.explain_best_matches(*_load_requests_and_index(spark, data_dir))


def recipe_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each recipe appears in search results, including recipes that never do."""
    return review.compute_exposure(*_load_requests_and_index(spark, data_dir))


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly hit rate and rank of checked recipes when searching by a check's groceries."""
    tables = Tables(spark, data_dir)
    return review.evaluate_weekly_quality(
        tables.checks, SearchIndex.build(tables.documents)
    )


def search_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare best matches before and after ingesting pending messages into a catalog copy."""
    tables = Tables(spark, data_dir)
    catalog = Workspace.new(spark, "refreshed").catalog
    catalog.append(tables.documents)
    rescan_into_catalog(tables.topic, catalog)
    old_index = SearchIndex.build(tables.documents)
    new_index = SearchIndex.build(catalog.read())
    return review.compare_best_matches(tables.requests, old_index, new_index)


def grocery_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest ingredient term for each grocery term that matches no ingredient."""
    tables = Tables(spark, data_dir)
    return suggest_spellings(tables.requests, tables.documents)


def _load_requests_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SearchIndex]:
    tables = Tables(spark, data_dir)
    return tables.requests, SearchIndex.build(tables.documents)
