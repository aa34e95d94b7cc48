"""Feature hashing that bounds the model size regardless of vocabulary size."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

# This many features per distinct word avoids most hash collisions. Beyond MAX_COLUMNS, collisions
# become more frequent, but no word is dropped.
FEATURES_PER_WORD = 4
MAX_COLUMNS = 1 << 18


def build_word_hasher(rows: DataFrame, words_column: str, output: str) -> HashingTF:
    """Build a ``HashingTF`` for the array ``words_column``, sized to its vocabulary in ``rows``."""
    vocab_size = rows.select(explode(words_column).alias("word")).distinct().count()
    num_features = min(1 << (FEATURES_PER_WORD * vocab_size).bit_length(), MAX_COLUMNS)
    return HashingTF(inputCol=words_column, outputCol=output, numFeatures=num_features)
