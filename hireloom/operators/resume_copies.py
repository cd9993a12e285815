"""Copy and checksum resume files on the executors. Only file names are joined and shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.operators.joins import skew_join
from hireloom.session import shuffle_partitions
from hireloom.sources import blobs

_CHUNK_BYTES = 1 << 20
_FILE_STATS_TYPE = pa.struct({"file_size": pa.int64(), "sha256": pa.string()})


def copy_downloads(
    df: DataFrame, manifest: DataFrame, downloads_dir: str, site_dir: str
) -> DataFrame:
    """Copy the `file` for each row's `fetch_id` to its `resume_attachment` path under `site_dir`.

    Returns the rows whose source file exists, with its `file_size` and `sha256`. Paths that escape
    `downloads_dir` are treated as missing. Every evaluation repeats the copy, so materialize the
    result.
    """

    def copy_file(file_name: str | None, attachment: str) -> tuple[int, str] | None:
        source_path = f"{downloads_dir}/{file_name}"
        if (
            not file_name
            or ".." in file_name.split("/")
            or blobs.size(source_path) is None
        ):
            return None
        blobs.write(site_dir + attachment, _read_chunks(source_path))
        return _compute_file_stats(site_dir + attachment)

    @F.arrow_udf(from_arrow_type(_FILE_STATS_TYPE))
    def copy_batch(file_names: pa.Array, attachments: pa.Array) -> pa.Array:
        return pa.array(
            map(copy_file, file_names.to_pylist(), attachments.to_pylist()),
            _FILE_STATS_TYPE,
        )

    to_copy = skew_join(
        df, manifest.select("fetch_id", "file").distinct(), ["fetch_id"]
    )
    file_stats = copy_batch.asNondeterministic()("file", "resume_attachment")
    return _map_file_stats(to_copy, file_stats).dropna(subset="file_size")


def with_file_stats(df: DataFrame, site_dir: str) -> DataFrame:
    """Add `file_size` and `sha256` for each `resume_attachment`; null if the file is missing."""

    @F.arrow_udf(from_arrow_type(_FILE_STATS_TYPE))
    def compute_batch_stats(attachments: pa.Array) -> pa.Array:
        file_stats = (
            _compute_file_stats(site_dir + path) if path else None
            for path in attachments.to_pylist()
        )
        return pa.array(file_stats, _FILE_STATS_TYPE)

    return _map_file_stats(
        df, compute_batch_stats.asNondeterministic()("resume_attachment")
    )


def _map_file_stats(df: DataFrame, file_stats: Column) -> DataFrame:
    """Repartition the rows and add the fields of `file_stats` as columns.

    The rows are small but the files are large, so Spark would otherwise use too few tasks.
    """
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn("measures", file_stats).select(
        *df.columns, "measures.*"
    )


def _compute_file_stats(path: str) -> tuple[int, str] | None:
    if (size := blobs.size(path)) is None:
        return None
    digest = hashlib.sha256()
    for chunk in _read_chunks(path):
        digest.update(chunk)
    return size, digest.hexdigest()


def _read_chunks(path: str) -> Iterator[bytes]:
    with blobs.open_file(path) as file:
        yield from iter(partial(file.read, _CHUNK_BYTES), b"")
