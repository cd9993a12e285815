"""Feature extraction helpers that represent features as arrays of string tokens.

The models use feature hashing to map tokens to a fixed-length vector. This needs no vocabulary
pass, handles nulls and values unseen in training, and keeps model size independent of data size.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.text import as_column, fill_null, text, words


def facts(*names: str, **expressions: Column) -> Column:
    """Build a `name=value` token for each column and expression. Nulls get their own token."""
    features = {name: name for name in names} | expressions
    return F.array(
        *(
            fill_null(text(f"{name}=", as_column(value)), name)
            for name, value in features.items()
        )
    )


def word_tokens(name: str) -> Column:
    """Build a `name:word` token for each distinct word in a text column."""
    return F.transform(
        F.array_distinct(words(name)), lambda word: text(f"{name}:", word)
    )


def log2_bucket(value: Column) -> Column:
    """Bucket a number on a log2 scale (0, 1-2, 3-6, 7-14, ...). Negative values map to null."""
    return F.when(value >= 0, F.floor(F.log2(value + 1)))


def build_hashing_tf(num_features: int) -> HashingTF:
    """Build the pipeline stage that hashes the `tokens` column into the `features` vector."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
