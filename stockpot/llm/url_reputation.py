"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation is an empirical Bayes estimate from labelled page outcomes. A host's bad-page rate is
shrunk towards its registered domain's rate, the domain's towards its public suffix's, and the
suffix's towards the global rate. A host is blocked only if its posterior lower bound exceeds the
threshold, so a few bad pages are not enough. An unseen host on a bad domain is blocked too,
provided the data show that host rates correlate with their domain's rate.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from stockpot.llm import urls
from stockpot.llm.priors import Beta, prior_strength, prior_mean
from stockpot.llm.text_signals import symbol_count, word_count
from stockpot.operators.rows import add_column_once, join_skewed
from stockpot.scratch import materialize_table

RULE_SCHEMA = "verdict string, host string, path string"

_LEVELS = ("suffix", "domain", "host")

# Scripts, styles, comments, tags and character references. Unclosed markup matches to end of input.
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[/!a-z][^>]*+>?|&#?\w{1,32};"


@dataclass(frozen=True)
class Policy:
    """Block hosts whose bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Collection[str] = urls.PUBLIC_SUFFIXES


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    policy: Policy = Policy(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``outcomes`` are labelled pages ``(url, bad)``. Each row of ``rules`` (see ``RULE_SCHEMA``)
    matches its host and all subdomains by path prefix. The longest match sets the verdict,
    ``allow`` or ``block``, and ``block`` wins ties. If no rule matches, ``rule`` is null and
    ``policy`` is applied to ``bad_rate_bound``, the lower bound of the host's posterior
    ``bad_rate``. Rules match the host as written; reputation ignores userinfo, port and a
    trailing dot.

    A URL that is null or has no ``://`` gets an empty host and path, and is treated as an unknown
    host. A rule with a null path matches every path, and a rule with a null host or verdict is
    ignored. Pages are not deduplicated. Other columns are dropped.
    """
    url = col(url_column)
    parsed_urls = pages.select(
        col(id_column).alias("page_id"),
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
    )
    hosts = materialize_table(parsed_urls.select("host").distinct(), "hosts")
    reputation = host_reputation(outcomes, hosts, policy).withColumnRenamed(
        "host", "site"
    )
    hosts = (
        hosts.join(_rules_by_host(hosts, rules), "host", "left")
        .withColumn("site", urls.normalize_host(col("host")))
        .join(reputation, "site")
    )

    best_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule.path))
    )
    reputation_verdict = when(col("bad_rate_bound") > policy.max_bad_rate, "block")
    return join_skewed(parsed_urls, hosts, "host").select(
        "page_id",
        "host",
        "path",
        best_match.rule.alias("rule"),
        coalesce(best_match.verdict, reputation_verdict.otherwise("allow")).alias(
            "verdict"
        ),
        "bad_rate",
        "bad_rate_bound",
    )


def host_reputation(
    outcomes: DataFrame, hosts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Estimate the posterior bad-page rate of each ``host`` in ``hosts`` or ``outcomes``.

    Also returns its ``domain``, ``suffix``, ``trials`` (labelled pages) and ``failures`` (bad
    pages). ``outcomes`` are ``(url, bad)`` rows; those with a null label or no host are ignored,
    and duplicates are all counted. Hosts are counted and returned without userinfo, port or a
    trailing dot.
    """
    host = col("host")
    labelled = outcomes.select(
        urls.extract_host(col("url")).alias("host"), col("bad").cast("boolean")
    ).where(host != "")
    counts = (
        labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy(urls.normalize_host(host).alias("host"))
        .agg(count_if("bad").alias("failures"), count("bad").alias("trials"))
        .withColumn("suffix", urls.public_suffix(host, policy.public_suffixes))
        .withColumn("domain", urls.registered_domain(host, col("suffix")))
    )
    counts = materialize_table(counts, "hosts")

    groups = _totals(counts, _LEVELS[:1]).withColumn("prior", lit(prior_mean(counts)))
    for depth in range(2, len(_LEVELS) + 1):
        groups = _inherit_priors(
            _totals(counts, _LEVELS[:depth]), groups, _LEVELS[: depth - 1]
        )
    posterior = _fitted_prior(groups).after(col("failures"), col("trials"))
    return groups.select(
        *reversed(_LEVELS),
        "trials",
        "failures",
        F.round(posterior.mean, 6).alias("bad_rate"),
        F.round(posterior.lower_bound(policy.confidence), 6).alias("bad_rate_bound"),
    )


def content_outcomes(
    pages: DataFrame, min_words: int = 50, max_symbols_per_100_words: int = 10
) -> DataFrame:
    """Heuristically label ``(url, html)`` pages from a crawl that has no manual labels.

    A page is ``bad`` if its visible text has too few words or too high a symbol-to-word ratio.
    Null HTML gets a null label.
    """
    visible_text = col("visible")
    with_text = add_column_once(pages, "visible", regexp_replace("html", _MARKUP, " "))
    num_words = col("words")
    num_symbols = symbol_count(visible_text).cast("bigint")
    is_bad = (num_words < min_words) | (
        100 * num_symbols > max_symbols_per_100_words * num_words
    )
    with_counts = add_column_once(
        with_text, "words", word_count(visible_text).cast("bigint")
    )
    return with_counts.select("url", is_bad.alias("bad"))


def _totals(counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(n).alias(n) for n in ("failures", "trials"))
    )


def _fitted_prior(groups: DataFrame) -> Beta:
    return Beta.around(col("prior"), prior_strength(groups, col("prior")))


def _inherit_priors(
    children: DataFrame, parents: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Set each child's ``prior`` to its parent's leave-one-out posterior mean.

    Excluding the child avoids double-counting its pages.
    """
    sibling_posterior = _fitted_prior(parents).after(
        col("all_failures") - col("failures"), col("all_trials") - col("trials")
    )
    parents = parents.withColumnsRenamed(
        {"failures": "all_failures", "trials": "all_trials"}
    )
    joined = join_skewed(children, parents, list(join_keys))
    return materialize_table(
        joined.select(*children.columns, sibling_posterior.mean.alias("prior"))
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains as structs that sort by precedence."""
    domain = urls.lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule_name = concat(domain, path)
    rule = struct(
        length(rule_name), "verdict", rule_name.alias("rule"), path.alias("path")
    )
    rules = rules.dropna(subset=["host", "verdict"])
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domain_suffix = explode(urls.domain_suffixes(col("host"), max_labels))
    return (
        hosts.select("host", domain_suffix.alias("domain"))
        .join(rules.select(domain.alias("domain"), rule.alias("rule")), "domain")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
