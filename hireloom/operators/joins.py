"""Join helpers for skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.session import MAX_PUSHDOWN_KEYS

_KEY_HASH = "_key_hash"
# Maximum number of hash slots that `split_by_hash_filter` broadcasts.
HASH_FILTER_SLOTS = 1 << 22


def skew_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting hot keys in `rows` across multiple tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A side just grouped by the join key reuses its partitioning, so the hot key silently
    lands in one task. Adding the key's hash to the join key forces a new shuffle on both sides.
    Spark still broadcasts `other` if it is small enough.
    """
    key_hash = F.xxhash64(*key)
    left = rows.withColumn(_KEY_HASH, key_hash)
    right = other.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*key, _KEY_HASH], how).drop(_KEY_HASH)


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def matching(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], exactly: bool = True
) -> DataFrame:
    """Left semi join `rows` with `wanted`, tolerating skewed keys on either side.

    Pass `exactly=False` to prefilter before a join with `wanted`. Unmatched rows are then dropped
    only if the keys can be broadcast, to avoid scanning and shuffling twice for the same join.
    """
    keys = wanted.select(*key).distinct()
    if exactly or can_broadcast(keys):
        return skew_join(rows, keys, key, "left_semi").select(rows.columns)
    return rows


def lacking(rows: DataFrame, unwanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left anti join `rows` with `unwanted`, tolerating skewed keys on either side."""
    return skew_join(rows, unwanted.select(*key).distinct(), key, "left_anti").select(
        rows.columns
    )


def key_filter(wanted: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every non-null value of `column` in `wanted`.

    A join scans the other side in full, whereas literal values let Parquet skip row groups and
    pages using statistics and Bloom filters. Above `MAX_PUSHDOWN_KEYS` values, a range predicate is
    used. The lowest and highest values are still listed if that at least halves the range, so a few
    old ids in a batch of new ones don't cause a full table scan.
    """
    key = F.col(column)
    keys_per_end = MAX_PUSHDOWN_KEYS // 2
    values = wanted.select(column).dropna().distinct()
    lowest, highest = (
        values.orderBy(order).limit(keys_per_end + 1) for order in (key, key.desc())
    )
    extremes = [
        value for (value,), _ in groupby(sorted(lowest.union(highest).collect()))
    ]
    if len(extremes) <= MAX_PUSHDOWN_KEYS:
        return key.isin(extremes)
    low = extremes[keys_per_end]
    high = extremes[-keys_per_end - 1]
    if 2 * _key_distance(low, high) > _key_distance(extremes[0], extremes[-1]):
        return key.between(extremes[0], extremes[-1])
    return key.between(low, high) | key.isin(
        extremes[:keys_per_end] + extremes[-keys_per_end:]
    )


def _key_distance(low: Any, high: Any) -> Any:
    """Return the distance between two keys, treating strings and bytes as base-256 fractions."""
    if isinstance(low, str):
        low, high = low.encode(), high.encode()
    if isinstance(low, (bytes, bytearray)):
        low, high = (
            Fraction(int.from_bytes(bound), 256 ** len(bound)) for bound in (low, high)
        )
    return high - low


def narrow(table: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Prune a stored table with `key_filter`, keeping all matches and possibly false positives."""
    return table.filter(key_filter(wanted, column))


def is_large_batch(batch: DataFrame, table: DataFrame, column: str) -> bool:
    """Return whether `batch` is too large relative to `table` to benefit from `key_filter`.

    Collecting the keys scans the batch. Once it has half as many keys as the table, that scan reads
    more than the filter can skip. Estimates come from file sizes, so materialize the batch first.
    """
    batch_bytes, table_bytes = (
        df.select(column)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for df in (batch, table)
    )
    return 2 * batch_bytes >= table_bytes and not can_broadcast(batch.select(column))


def prune_unless_large_batch(
    table: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Apply `narrow`, or return the full table without scanning the batch if `is_large_batch`."""
    return (
        table if is_large_batch(batch, table, column) else narrow(table, batch, column)
    )


def look_up(table: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Semi join a stored table with `wanted`, using predicate pushdown to limit the scan."""
    return matching(narrow(table, wanted, column), wanted, [column])


def anti_join_history(
    rows: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left anti join like `lacking`, optimized for a `history` that may be far larger than `rows`.

    Spark can't broadcast the left side of an anti join. Semi joining the history with the batch's
    keys first lets it broadcast those, so a small batch scans the history without shuffling it. For
    a large batch, Spark instead deduplicates the history before the shuffle.
    """
    history = history.select(*key)
    leading_column = key[0]
    if dict(rows.dtypes)[leading_column] == "bigint":
        # Sequential ids increase over time, so a range filter skips nearly all older files.
        min_id, max_id = (
            rows.agg(agg_fn(leading_column)).scalar() for agg_fn in (F.min, F.max)
        )
        history = history.filter(F.col(leading_column).between(min_id, max_id))
    seen_keys = matching(history.distinct(), rows, key, exactly=False)
    return skew_join(rows, seen_keys, key, "left_anti").select(rows.columns)


def split_by_hash_filter(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches.

    Joining only the possible matches keeps most wide rows out of the shuffle when `wanted` is too
    large to broadcast. The false positive rate grows with the number of keys in `wanted`.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(HASH_FILTER_SLOTS))
    occupied_slots = F.broadcast(wanted.select(slot.alias(_KEY_HASH)).distinct())
    in_slot = slot == F.col(_KEY_HASH)
    return rows.join(occupied_slots, in_slot, "left_semi"), rows.join(
        occupied_slots, in_slot, "left_anti"
    )
