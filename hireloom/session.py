"""Spark session configuration for the library."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Maximum number of lookup keys pushed down to a scan as an IN filter.
MAX_PUSHDOWN_KEYS = 500

# Performance defaults. Values already set on the cluster take precedence.
DEFAULT_CONF = {
    # Split skewed join partitions aggressively, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above this threshold, only an IN list's min and max are checked against Parquet statistics.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS),
    # Keep Arrow batches small: a Python worker uses many times a text batch's size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2MB",
}

# These take effect only when a session starts, so `prepare_session` can't apply them.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat their plans. Generated code is compiled only once if it
    # stays in the codegen cache and every stream's cloned session uses the same class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Table reads call this automatically."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.sparkContext.master.startswith("local"):
        # Let local Python workers import the library without installing it.
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parent.parent)
        )
    return spark


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("hireloom").config(
        map={**STARTUP_CONF, **(config or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return prepare_session(builder.getOrCreate())


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
