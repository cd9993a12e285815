"""Strict parsing of JSON payloads from external systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.text import as_column, text


def json_object(body: Column | str, schema: str) -> Column:
    """Parse text or bytes into a struct, or null if the input isn't exactly one UTF-8 JSON object.

    Keys are case-sensitive. Numbers and booleans are cast to text in string fields, and a type
    mismatch nulls only the affected field. The variant type is used because `from_json` can't
    distinguish a type mismatch from a malformed payload.

    The result is a single-row generator, so assign it to its own column in `select` or
    `withColumn`. This prevents Spark from inlining the parse into every downstream filter.
    """
    body = as_column(body)
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body in
    # an array followed by a sentinel, and accept it only if the sentinel is the second element.
    sentinel = F.xxhash64(body)
    parsed_array = F.try_parse_json(
        text("[", F.try_validate_utf8(body.cast("string")), ",", sentinel, "]")
    )

    def extract_payload(items: Column) -> Column:
        sentinel_matches = F.try_variant_get(items, "$[1]", "bigint") == sentinel
        return F.when(
            sentinel_matches, F.try_variant_get(items, "$[0]", f"struct<{schema}>")
        )

    return F.explode(F.transform(F.array(parsed_array), extract_payload))
