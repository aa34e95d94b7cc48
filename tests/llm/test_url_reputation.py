"""Tests for URL rules and host reputation. All URLs, pages and labels built here are synthetic."""

from __future__ import annotations

import re

from pyspark.sql.functions import col

from stockpot.llm import queries, urls
from stockpot.llm.tables import read_table
from stockpot.llm.url_reputation import RULE_SCHEMA, content_outcomes, filter_urls
from tests.llm.support import prose, with_extra_columns, write_tables
from tests.support import create_df, collect_as_dicts, to_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string"
OUTCOME_SCHEMA = "url string, bad boolean"

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "HTTP://WWW.Example.NET/en/A?x=/de/#y",
    "http://İ.example.net/EN/",
    "http://example.net",
    "http://example.net?/en/",
    "http://badexample.net/en/",
    "http://net/",
    "http://internet/",
    "http://example.net:80/en/",
    "x?y://a.org/fr/\nb://c.net/",
    "http://" + "a." * 5000 + "example.com/de/",
]


def apply_rules(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(spark, corpus, tmp_path):
    pages = to_sorted_rows(read_table(spark, corpus, "pages"))
    pages += [(-1, url, None) for url in 2 * EDGE_CASE_URLS]
    result_df = queries.url_verdicts(spark, write_tables(tmp_path, pages=pages))
    expected = [(page_id, *apply_rules(url)) for page_id, url, _ in pages]
    verdicts = to_sorted_rows(result_df, "page_id", "host", "path", "rule", "verdict")
    assert sorted(verdicts, key=repr) == sorted(expected, key=repr)


def make_labelled_urls(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


def compute_host_verdicts(
    spark, hosts, extra_outcomes: list[tuple], rules: list[tuple]
) -> dict[str, str]:
    """Return each host's verdict, given a baseline of 30 reputable domains and one spam domain."""
    outcomes = [*extra_outcomes, (None, True), ("http://h0.site0.com/", None)]
    for i in range(60):
        outcomes += make_labelled_urls(
            f"h{i % 2}.site{i // 2}.{'com' if i < 40 else 'co.uk'}", 2, 18
        )
    for i in range(6):
        outcomes += make_labelled_urls(f"h{i}.farm.co.uk", 29, 1)
    pages_df = create_df(
        spark, [(None, f"https://{host}/") for host in hosts], PAGE_SCHEMA
    )
    result_df = filter_urls(
        with_extra_columns(pages_df, "host verdict rules"),
        with_extra_columns(create_df(spark, outcomes, OUTCOME_SCHEMA), "host trials"),
        create_df(spark, rules, RULE_SCHEMA),
    )
    rows = collect_as_dicts(result_df)
    assert all(0 <= row["bad_rate_bound"] <= row["bad_rate"] <= 1 for row in rows)
    return {row["host"]: row["verdict"] for row in rows}


def test_unseen_host_inherits_domain_reputation_unless_rule_matches(spark):
    expected = {
        "unseen.farm.co.uk": "block",
        "unseen.site0.com": "allow",
        "unseen.co.uk": "allow",
        "h1.farm.co.uk": "allow",
        "tied.org": "block",
    }
    rules = [("allow", "H1.farm.co.uk", None), ("block", None, "/"), (None, "com", "/")]
    rules += ("allow", "tied.org", "/"), ("block", "tied.org", "/")
    assert compute_host_verdicts(spark, expected, [], rules) == expected


def test_host_overrides_domain_reputation_only_with_enough_evidence(spark):
    outcomes = make_labelled_urls("unlucky.site0.com", 2, 0) + make_labelled_urls(
        "hacked.site1.com", 200, 5
    )
    outcomes += make_labelled_urls("honest.farm.co.uk", 0, 20)
    expected = {
        "unlucky.site0.com": "allow",
        "hacked.site1.com": "block",
        "h0.site1.com": "allow",
        "h0.farm.co.uk": "block",
        "honest.farm.co.uk": "allow",
    }
    assert compute_host_verdicts(spark, expected, outcomes, []) == expected


def test_reputation_ignores_port_userinfo_and_trailing_dot(spark):
    expected = {
        "h0.farm.co.uk:8080": "block",
        "h0.site0.com:x@h0.farm.co.uk.": "block",
        "h0.farm.co.uk@h0.site0.com": "allow",
        "192.0.2.44": "block",
        "[2001:db8::1]:443": "allow",
    }
    outcomes = make_labelled_urls("192.0.2.44:81", 200, 0) + make_labelled_urls(
        "[2001:db8::1]", 0, 200
    )
    assert compute_host_verdicts(spark, expected, outcomes, []) == expected


def test_ip_address_is_its_own_registered_domain(spark):
    host = col("host")
    addresses = [("192.0.2.44",), ("[::ffff:192.0.2.44]",)]
    domain = urls.registered_domain(host, urls.public_suffix(host))
    assert (
        to_sorted_rows(create_df(spark, addresses, "host string").select(domain))
        == addresses
    )


def test_registered_domains_respect_public_suffixes(spark):
    expected = [
        ("", ""),
        ("a.b.c.com", "c.com"),
        ("co.uk", "co.uk"),
        ("x.y.co.uk", "y.co.uk"),
    ]
    host = col("host")
    domain = urls.registered_domain(host, urls.public_suffix(host))
    assert (
        to_sorted_rows(create_df(spark, expected, "host string").select(host, domain))
        == expected
    )


def test_content_outcomes_use_only_visible_text(spark, rng):
    text = prose(rng, 60)
    expected = {
        f"<p>{text}</p><script>{'a && b; ' * 99}</script>&amp;": False,
        f"<p>thin</p><!-- {text} --><style>{text}": True,
        f"<p>{text.replace(' ', ' | ')}</p>": True,
        "<a " * 100_000: True,
        None: None,
    }
    pages_df = create_df(spark, list(zip("abcde", expected)), "url string, html string")
    assert [is_bad for _, is_bad in to_sorted_rows(content_outcomes(pages_df))] == list(
        expected.values()
    )
