"""String and null-handling column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def text(*parts: Column | str) -> Column:
    """Concatenate literals and columns cast to string, returning null if any column is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def fill_null(column: Column | str, default: object) -> Column:
    """Replace nulls with a default value. Empty strings are left unchanged."""
    return F.coalesce(column, F.lit(default))


def is_filled(column: Column | str) -> Column:
    """Return true if the string is neither null nor empty, and false otherwise."""
    column = as_column(column)
    return column.isNotNull() & (column != "")


def empty_to_null(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(column), F.lit(""))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Check for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~as_column(left).eqNullSafe(as_column(right))


def deterministic_id(prefix: str, *parts: Column | str) -> Column:
    """Build a prefixed id from a hash of the given columns, so replays produce the same id."""
    composite_key = F.concat_ws(
        "\x1f", *(as_column(part).cast("string") for part in parts)
    )
    return text(f"{prefix}-", F.substring(F.sha2(composite_key, 256), 1, 32))


def words(column: Column | str) -> Column:
    """Tokenize text into lowercase words, stripping HTML tags and entities. Null yields `[]`."""
    plain_text = F.regexp_replace(
        F.lower(fill_null(column, "")), r"<[^<>]*>|&#?\w+;", " "
    )
    return F.regexp_extract_all(
        plain_text, F.lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}+#]*"), 0
    )
