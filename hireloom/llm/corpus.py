"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.session import prepare_session
from hireloom.sources.tables import table_path

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` without enforcing a schema."""
    return prepare_session(spark).read.parquet(table_path(corpus_dir, table_name))


def sanitize_utf8(text_col: Column | str) -> Column:
    """Make text safe for Python by replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(fill_null(text_col, ""))


def word_count(text_col: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(fill_null(text_col, ""), F.lit(WORD_PATTERN)).cast("bigint")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
