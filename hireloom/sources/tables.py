"""Typed readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.session import prepare_session
from hireloom.sources import files
from hireloom.sources.schemas import TABLE_SCHEMAS

# The size at which Parquet writers usually start a new row group.
ROW_GROUP_BYTES = 128 << 20
# Up to this size, processing the input in a single task is faster than shuffling it.
SMALL_INPUT_BYTES = 512 << 10
# By default a stream ignores a file that is a week older than the newest one it has seen.
INCLUDE_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}


class SchemaError(ValueError):
    """Raised when a declared column is missing from input files or has the wrong type."""


@dataclass(frozen=True)
class Between:
    """An inclusive range filter for `scan`. A bound of None leaves that side unbounded."""

    low: Any = None
    high: Any = None


def table_path(base_dir: str, name: str) -> str:
    """Return the path of an input table under `base_dir`."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        prepare_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(base_dir, name))
    )


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files as they arrive, oldest first."""
    # A plain streaming path must be a directory, whereas a glob can also match a single file.
    return stream_files(
        spark, table_path(base_dir, f"{{{name}}}"), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream the Parquet files that match a glob pattern."""
    reader = (
        prepare_session(spark)
        .readStream.schema(schema)
        .options(**INCLUDE_OLD_FILES_OPTIONS)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it launches no tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores before a transformation that costs far more than the scan.

    Each row group is read by a single task, and compressed text can be costly to process despite
    its small size. Input with roughly one row group per core, or more, is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    file_count = files.count_input_files(df)
    if not 0 < file_count < cores:
        return df
    size = sum(files.size(spark, path) for path in files.list_input_files(df))
    return (
        df.repartition(cores)
        if SMALL_INPUT_BYTES < size < cores * ROW_GROUP_BYTES
        else df
    )


def scan(
    df: DataFrame,
    columns: Sequence[str] = ("*",),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select the given columns from the rows that match every filter.

    `where` maps a column to a value (equality), to a list, tuple or set (membership) or to a
    `Between`. None values are ignored, which is convenient for optional filters.
    """
    for name, filter_value in (where or {}).items():
        if filter_value is not None:
            df = df.where(_build_predicate(F.col(name), filter_value))
    return df.select(*columns)


def _build_predicate(column: Column, filter_value: Any) -> Column:
    if isinstance(filter_value, Between):
        meets_lower = (
            F.lit(True) if filter_value.low is None else column >= filter_value.low
        )
        meets_upper = (
            F.lit(True) if filter_value.high is None else column <= filter_value.high
        )
        return meets_lower & meets_upper
    if isinstance(filter_value, (list, tuple, set, frozenset)):
        return column.isin(list(filter_value))
    return column == filter_value
