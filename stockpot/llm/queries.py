"""Named queries that apply each corpus operator, with its production settings, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    sha2,
    size,
)

from stockpot.llm import (
    decontamination,
    host_rules,
    packing,
    pseudonyms,
    url_reputation,
)
from stockpot.llm.jaccard_join import JaccardJoin
from stockpot.llm.language_crf import LanguageTagger
from stockpot.llm.quality_classifier import QualityClassifier
from stockpot.llm.sampling import in_fold
from stockpot.llm.tables import read_table
from stockpot.llm.tokenizing import Vocabulary
from stockpot.llm.toxicity import ToxicityChain

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048

# Static allow/block rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.stockpot.pseudonym.secret"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the labels is ``held_out`` for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", folds=5, fold=0)
    scored = QualityClassifier.fit(docs, labels.where(~held_out)).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    return host_rules.evaluate_documents(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matched_ids = array_sort(
        array_distinct(col("matches.item_id").cast("array<string>"))
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(matched_ids).cast("bigint").alias("n_items"),
        sha2(array_join(matched_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 90% on three-word shingles)."""
    join = JaccardJoin.of(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return join.components().select("doc_id", "n_shingles", "component_id", "class_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, url_reputation.RULE_SCHEMA)
    return url_reputation.filter_urls(
        pages, url_reputation.content_outcomes(pages), rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag and its probability for each toxicity category."""
    chain = fit_toxicity(spark, data_dir)
    scored = chain.score(read_table(spark, data_dir, "documents"))
    toxic = (col("p_toxic") > TOXICITY_THRESHOLD).alias("toxic")
    return scored.select("doc_id", toxic, *(f"p_{name}" for name in chain.models))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language. A quarter of them is ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=4, fold=2)
    tagged = LanguageTagger.fit(docs.where(~held_out)).tag(docs)
    num_spans = size("spans").cast("bigint").alias("n_spans")
    return tagged.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", num_spans
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    docs = read_table(spark, data_dir, "documents")
    num_replaced = size("findings").cast("bigint").alias("n_replaced")
    return pseudonyms.pseudonymize(docs, pseudonym_key(docs)).select(
        "doc_id", "text", num_replaced
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train the toxicity classifier chain on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return ToxicityChain.fit(docs, labels)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the production tokenizer. Its directory defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Vocabulary.from_file(path, by_word=True)
    return packing.pack_documents(docs, vocabulary, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def pseudonym_key(docs: DataFrame) -> bytes:
    """Return the session's ``PSEUDONYM_KEY_SETTING``, or derive a key from ``docs`` if unset."""
    configured_key = docs.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None)
    return (
        configured_key.encode()
        if configured_key
        else pseudonyms.derive_corpus_key(docs)
    )
