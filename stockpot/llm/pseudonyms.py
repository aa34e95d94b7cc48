"""Format-preserving pseudonymization of PII.

A pseudonym is a keyed permutation of the original value. The mapping is one-to-one and consistent
across documents, and needs no lookup table or shuffle. Anyone with the key can reverse it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, conv, sha2, substring

from stockpot.llm.batches import annotate, temp_column_name, sanitize_text
from stockpot.llm.feistel import Feistel
from stockpot.llm.pii_formats import PII_TYPES

# Every PII value contains one of these characters and never spans lines, so most lines are skipped.
_PII_PREFILTER = re.compile("[0-9@]")

_PII_PATTERN = re.compile(
    "|".join(
        f"{kind.lead_in}(?P<{name}>{kind.pattern})" for name, kind in PII_TYPES.items()
    ),
    re.ASCII,
)

_FINDING = pa.struct({"kind": pa.string(), "start": pa.int64(), "length": pa.int64()})


def pseudonymize(
    docs: DataFrame, key: bytes, text_column: str = "text", *, reverse: bool = False
) -> DataFrame:
    """Replace PII in each text with pseudonyms, or restore the originals if ``reverse`` is set.

    Replaces e-mail addresses, credentials, and valid card numbers, IBANs, SSNs, phone numbers,
    IPv4 addresses and dates. Adds a ``findings`` column with the ``kind``, ``start`` and
    ``length`` (in code points) of each replaced value.

    Text length is preserved. Texts without findings, including null and empty ones, are unchanged.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    temp_column = temp_column_name("text")
    schema = f"{temp_column} string, findings array<struct<kind string, start bigint, length bigint>>"
    annotated = annotate(
        docs, text_column, partial(_pseudonymize_batch, Feistel(key, reverse)), schema
    )
    return annotated.withColumn(text_column, coalesce(temp_column, text_column)).drop(
        temp_column
    )


def derive_corpus_key(docs: DataFrame, text_column: str = "text") -> bytes:
    """Derive a fallback key from the corpus. Recomputing it requires the original texts.

    Pseudonyms are stable across reruns, but any change to the corpus produces new ones.
    """
    digests = docs.select(sha2(sanitize_text(text_column), 256).alias("digest"))
    digest_parts = (conv(substring("digest", 1 + 16 * i, 16), 16, 10) for i in range(4))
    sums = digests.agg(
        *(F.sum(part.cast("decimal(38)")) for part in digest_parts)
    ).first()
    return hashlib.sha256(" ".join(map(str, sums)).encode()).digest()


def pseudonymize_text(
    text: str, cipher: Feistel
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the (kind, start, length) of each replacement."""
    segments, findings, last_end = [], [], 0
    for match in _matches(text):
        kind = match.lastgroup
        if (pseudonym := PII_TYPES[kind].pseudonym(match[kind], cipher)) is not None:
            segments += text[last_end : match.start(kind)], pseudonym
            findings.append((kind, match.start(kind), len(pseudonym)))
            last_end = match.end(kind)
    return "".join(segments) + text[last_end:], findings


def _matches(text: str) -> Iterator[re.Match]:
    line_end = 0
    while candidate := _PII_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, candidate.start()) + 1
        if (line_end := text.find("\n", candidate.end())) < 0:
            line_end = len(text)
        yield from _PII_PATTERN.finditer(text, line_start, line_end)


def _pseudonymize_batch(cipher: Feistel, texts: pa.Array) -> list[pa.Array]:
    """Return the pseudonymized texts (null where no PII was found) and each row's findings."""
    pseudonymized = [None] * len(texts)
    findings = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PII_PREFILTER.pattern)
    ).to_pylist():
        text, findings[row] = pseudonymize_text(texts[row].as_py(), cipher)
        pseudonymized[row] = text if findings[row] else None
    return [
        pa.array(pseudonymized, pa.string()),
        pa.array(findings, pa.list_(_FINDING)),
    ]
