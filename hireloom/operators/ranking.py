"""Select first, last and top-N rows, reducing before the shuffle to avoid skew on large groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the `order` columns."""
    return _select_row_per_key(F.min_by, df, key, order)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the `order` columns."""
    return _select_row_per_key(F.max_by, df, key, order)


def _select_row_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in key))
    aggregated = df.groupBy(*key).agg(
        agg_func(value_struct, F.struct(*order)).alias("_row")
    )
    return aggregated.select(*key, "_row.*")


def min_max_per_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(key).agg(...)`, optimized for string or struct min/max on high-cardinality keys.

    Spark uses sort-based aggregation here, and ids with a common prefix sort slowly. Prepending the
    key's hash lets it compare a single number, which saves about a third of the runtime. The result
    isn't partitioned by the key, so this pays off before a `skew_join` rather than a regular join.
    """
    grouped = df.groupBy(F.xxhash64(*key).alias("_hash"), *key)
    return grouped.agg(*aggregates).drop("_hash")


def top(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with their 1-based `position`."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows for each key with their 1-based `position`.

    Spark's window group limit optimization keeps only the top rows per key in each task, but only
    up to a configured threshold. A larger limit would send a whole group to one task, so it raises
    `ValueError`.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"Raise {config_key} to keep {limit} rows per group")
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
