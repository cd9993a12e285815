"""Skew-tolerant running aggregates over each key's ordered rows.

A window function sorts all rows of a key in a single task. This module splits skewed keys into
contiguous slices. Each slice evaluates the window over its own rows, then merges in the aggregate
of the preceding (or following) slices. Slice boundaries affect only load balancing, never the
result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import as_column, fill_null
from hireloom.session import shuffle_partitions

# Lower bound on the target slice size, which is otherwise total rows / shuffle partitions.
MIN_SLICE_ROWS = 100_000
# Number of rows sampled per slice to estimate the slice boundaries.
PROBES_PER_SLICE = 40

_KEY_HASH, _SLICE = "_key_hash", "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row.

    `combine` merges the partial aggregate within the row's slice with that of the preceding (or
    following) slices; either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc

    def over(self, value: Column, key: Sequence[str], order: Sequence[str]) -> Column:
        """Aggregate `value` as a window function, excluding the current row."""
        window = Window.partitionBy(*key).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_preceding(value: Column | str) -> RunningAggregate:
    """Build a running maximum over all preceding rows.

    For a struct that starts with the order columns, this is the nearest preceding non-null value.
    """
    return RunningAggregate(as_column(value), F.max, F.greatest)


def min_following(value: Column | str) -> RunningAggregate:
    """Build a running minimum over all following rows."""
    return RunningAggregate(as_column(value), F.min, F.least, F.desc)


def row_number() -> RunningAggregate:
    """Build a 1-based row number within each key."""
    return RunningAggregate(
        F.lit(1),
        F.sum,
        lambda local_count, offset: fill_null(local_count, 0)
        + fill_null(offset, 0)
        + 1,
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows in ascending order. Keys must not be null.

    `rows` is evaluated more than once, including eagerly to compute the slice boundaries, so
    materialize it first if it is expensive.
    """
    bounds = _compute_slice_bounds(rows, key, order)
    if bounds is None:
        return rows.withColumns(
            {
                name: agg.combine(agg.over(agg.value, key, order), F.lit(None))
                for name, agg in columns.items()
            }
        )

    sliced = _with_slice_ids(rows, key, order, bounds)
    slice_key = [*key, _SLICE]
    cross_slice_aggs = {f"_far_{name}": agg for name, agg in columns.items()}
    # Safe to broadcast: about one boundary per shuffle partition and at most two rows per boundary.
    cross_slice_values = (
        sliced.filter(F.xxhash64(*key).isin(bounds[_KEY_HASH].unique().to_pylist()))
        .groupBy(*slice_key)
        .agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, agg in cross_slice_aggs.items()
            )
        )
        .withColumns(
            {
                name: agg.over(F.col(name), key, [_SLICE])
                for name, agg in cross_slice_aggs.items()
            }
        )
    )
    result_cols = {
        name: agg.combine(agg.over(agg.value, slice_key, order), F.col(f"_far_{name}"))
        for name, agg in columns.items()
    }
    joined = sliced.join(F.broadcast(cross_slice_values), slice_key, "left")
    return joined.withColumns(result_cols).select(*rows.columns, *columns)


def _compute_slice_bounds(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return the key hash and order values where slices start; None if no key needs splitting."""
    row_count = rows.count()
    rows_per_slice = max(
        row_count // shuffle_partitions(rows.sparkSession), MIN_SLICE_ROWS
    )
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(PROBES_PER_SLICE, rows_per_slice)
    sort_keys = rows.select(F.xxhash64(*key).alias(_KEY_HASH), *order)
    samples = sort_keys.sample(
        fraction=samples_per_slice / rows_per_slice, seed=0
    ).toArrow()
    samples = samples.sort_by([(name, "ascending") for name in samples.column_names])

    hashes = samples[_KEY_HASH].to_pylist()
    bound_indices = []
    slice_start = 0
    for index, key_hash in enumerate(hashes):
        if key_hash != hashes[slice_start]:
            slice_start = index
        elif index - slice_start == samples_per_slice:
            bound_indices.append(index)
            slice_start = index
    return samples.take(bound_indices) if bound_indices else None


def _with_slice_ids(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], bounds: pa.Table
) -> DataFrame:
    """Assign slice ids by counting boundaries at or before each row (unrolled binary search)."""
    bounds_df = rows.sparkSession.createDataFrame(bounds)
    sorted_bounds = bounds_df.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()
    sort_key = F.struct(F.xxhash64(*key).alias(_KEY_HASH), *order)
    rows = rows.withColumn(_SLICE, F.lit(0))
    for power in reversed(range(bounds.num_rows.bit_length())):
        is_at_or_after_bound = (
            F.get(sorted_bounds, F.col(_SLICE) + (2**power - 1)) <= sort_key
        )
        rows = rows.withColumn(
            _SLICE, F.col(_SLICE) + F.when(is_at_or_after_bound, 2**power).otherwise(0)
        )
    return rows
