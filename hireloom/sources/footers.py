"""Distributed schema validation of Parquet files, based on their footers."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.sources import blobs, files
from hireloom.sources.schemas import TABLE_SCHEMAS
from hireloom.sources.tables import SchemaError, create_local_df


def validate_file_schemas(
    spark: SparkSession, paths: Mapping[str, Collection[str]]
) -> None:
    """Raise `SchemaError` unless each table's files match its declared schema.

    Spark would silently read a missing column as null. Executors read every footer and group the
    files by the Parquet types of the declared columns; extra columns are allowed. One file per
    group is then validated with Spark's reader, so the job count is independent of the file count.
    """
    table_files = [(name, path) for name in paths for path in paths[name]]
    if not table_files:
        return
    expected_schemas = {name: StructType.fromDDL(TABLE_SCHEMAS[name]) for name in paths}
    columns = {name: set(schema.names) for name, schema in expected_schemas.items()}

    @F.arrow_udf("string")
    def describe_schemas(table_names: pa.Array, file_paths: pa.Array) -> pa.Array:
        pairs = zip(table_names.to_pylist(), file_paths.to_pylist(), strict=True)
        return pa.array(
            [_describe_file_schema(path, columns[name]) for name, path in pairs],
            pa.string(),
        )

    schemas = create_local_df(spark, table_files, "name string, path string")
    schemas = schemas.withColumn("kind", describe_schemas("name", "path")).groupBy(
        "name", "kind"
    )
    for name, _, path in sorted(schemas.agg(F.min("path")).collect()):
        _validate_file_schema(spark, path, name, expected_schemas[name])


def _describe_file_schema(path: str, columns: set[str]) -> str:
    """Return the Parquet types of the columns as a grouping key, or the path if unreadable."""
    try:
        with blobs.open_file(path) as file:
            footer = pq.read_metadata(file)
    except (OSError, ValueError):
        return path
    leaves = (leaf for leaf in footer.schema if leaf.path.split(".")[0] in columns)
    return ", ".join(
        f"{leaf.path} {leaf.physical_type} {leaf.logical_type}" for leaf in leaves
    )


def _validate_file_schema(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> None:
    try:
        actual_types = dict(spark.read.parquet(files.literal(path)).dtypes)
    except (PySparkException, Py4JJavaError) as error:
        raise SchemaError(f"{path} is missing or unreadable") from error
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, not {expected_type}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{path} does not fit table {name}: {'; '.join(mismatches)}")
