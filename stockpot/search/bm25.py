"""BM25 relevance (Robertson and Zaragoza, 2009), with statistics kept per field.

A request's meal type is looked up in titles and its groceries in ingredient lists. A document is a
hit if it shares any word, and scores the sum of ``qtf * idf * saturation`` over the shared words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

K1 = 1.2
B = 0.75

# Each searched field, and the answer of a request that is looked up in it.
QUERY_CLAUSES = {"title": "meal_type", "ingredients": "groceries"}

# Among equal scores the lowest id wins, then the lowest document key.
TIE_BREAKERS = ("id", "doc_key")

_SCORE_SCALE = 1e6

# Totals that are further apart than this never have the same score.
RESOLUTION = 1 / _SCORE_SCALE


def idf(df: Column, n: Column) -> Column:
    """How rare a term is that ``df`` of ``n`` documents have. It is never negative."""
    return log(1 + (n - df + 0.5) / (df + 0.5))


def saturation(tf, dl, avgdl):
    """What ``tf`` occurrences of a term are worth in a field of ``dl`` tokens.

    The arguments may be columns or arrays.
    """
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl))


def to_score(total):
    """Keep six decimals of a column or array, so that the order of additions decides no tie."""
    floor = F.floor if isinstance(total, Column) else np.floor
    return floor(total * _SCORE_SCALE + 0.5) / _SCORE_SCALE


def total_lower_bound() -> Column:
    """A total that every hit exceeds whose score is at least the row's ``score``."""
    return col("score") - RESOLUTION
