"""HMAC-SHA256 (RFC 2104) implemented with Spark's built-in `sha2` function."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hireloom.sources.tables import create_local_df

# SHA-256 block size and the ipad/opad bytes defined in RFC 2104.
BLOCK_BYTES = 64
INNER_PAD, OUTER_PAD = 0x36, 0x5C


def hmac_sha256(spark: SparkSession, message: Column, secret: str) -> Column:
    """Compute the HMAC-SHA256 of a binary column as lowercase hex.

    Spark prints literals in query plans and event logs, where the padded keys would leak the
    secret. They are passed as scalar subqueries instead, whose values are never printed.
    """
    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def build_padded_key(pad: int) -> Column:
        block = bytes(byte ^ pad for byte in key.ljust(BLOCK_BYTES, b"\0"))
        return create_local_df(spark, [(block,)], "padded_key binary").scalar()

    inner_digest = F.unhex(F.sha2(F.concat(build_padded_key(INNER_PAD), message), 256))
    return F.sha2(F.concat(build_padded_key(OUTER_PAD), inner_digest), 256)
