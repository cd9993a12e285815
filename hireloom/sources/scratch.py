"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hireloom.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="hireloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scope.get() or get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit.

    DataFrames built inside the block may depend on those files, so don't use them after it ends.
    """
    with files.TemporaryFolder(spark, get_checkpoint_folder(spark)) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet rather than checkpointed, so downstream steps benefit from
    column pruning and Spark has accurate size statistics when choosing a join strategy.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)
