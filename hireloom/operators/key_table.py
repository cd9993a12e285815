"""A bucketed table of key digests that supports point lookups without a full scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import can_broadcast, key_filter

KEY_SCHEMA = "digest binary, bucket int"
MIN_BUCKETS = 16
KEYS_PER_BUCKET = 5_000_000


def digest(*columns: Column) -> Column:
    """Hash string columns into a 16-byte `digest`. Nulls and empty strings hash differently."""
    return F.unhex(F.left(F.sha2(F.to_json(F.array(*columns)), 256), F.lit(32))).alias(
        "digest"
    )


def get_num_buckets(num_keys: int) -> int:
    """Return the bucket count for a table with `num_keys` keys."""
    return max(num_keys // KEYS_PER_BUCKET, MIN_BUCKETS)


def with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Return each row's `digest` and its hash `bucket`."""
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")
    return rows.select("digest", bucket.alias("bucket"))


@dataclass(frozen=True)
class KeyTable:
    """Stored digests, split into `buckets` partitions and sorted within each one."""

    rows: DataFrame
    buckets: int

    def among(self, lookup_keys: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose `digest` is in `lookup_keys`.

        For a small batch, joining on the bucket lets Spark reuse the broadcast for dynamic
        partition pruning, and the digest filter skips row groups and pages within each partition.
        This reads `lookup_keys` twice and doesn't help a large batch, whose digests are spread
        across the whole table.
        """
        if not can_broadcast(lookup_keys.select("digest")):
            return self.rows
        digest_filter = key_filter(lookup_keys, "digest")
        bucketed_keys = with_bucket(
            lookup_keys.select("digest").filter(digest_filter).distinct(), self.buckets
        )
        return self.rows.filter(digest_filter).join(
            bucketed_keys, ["bucket", "digest"], "left_semi"
        )
