"""Column expressions for parsing URLs."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# Common multi-label public suffixes. Every top-level domain is implicitly a suffix.
PUBLIC_SUFFIXES = frozenset(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.jp ne.jp or.jp co.kr com.cn com.tw "
    "co.in co.za com.ar com.br com.mx com.tr blogspot.com github.io".split()
)

# IP addresses have no public suffix, so they all share this placeholder.
IP_ADDRESS_SUFFIX = "(address)"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^(?:\d+(?:\.\d+){3}|\[.*\])\z"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::\d*+)?\z", "")


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, shortest first, up to ``max_labels`` labels."""
    num_labels = least(size(split(host, r"\.")), lit(max_labels))
    return transform(
        sequence(lit(1), num_labels), lambda count: _last_labels(host, count)
    )


def public_suffix(host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES) -> Column:
    """Return the longest of ``suffixes`` that matches ``host``, falling back to its last label.

    IP addresses map to ``IP_ADDRESS_SUFFIX``.
    """
    suffix = substring_index(host, ".", -1)
    for num_labels in sorted({name.count(".") + 1 for name in suffixes}):
        candidate = substring_index(host, ".", -num_labels)
        suffix = when(candidate.isin(sorted(suffixes)), candidate).otherwise(suffix)
    return when(host.rlike(_IP_ADDRESS), IP_ADDRESS_SUFFIX).otherwise(suffix)


def registered_domain(host: Column, suffix: Column) -> Column:
    """Return the public ``suffix`` plus the preceding label, if any. IP addresses are unchanged."""
    domain = _last_labels(host, size(split(suffix, r"\.")) + 1)
    return when(suffix == IP_ADDRESS_SUFFIX, host).otherwise(domain)


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)
