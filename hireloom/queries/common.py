"""Default settings and table access helpers shared by all queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hireloom.settings import Settings
from hireloom.sources import tables
from hireloom.sources.scratch import new_scratch_path
from hireloom.sources.warehouse import Warehouse

# Source of a query's input tables: a folder path, or a warehouse read at its current version.
DataSource = str | Warehouse

# Settings for the fictional deployment in the example data. Its secrets are used nowhere else.
EXAMPLE = Settings(
    as_of=datetime(2024, 1, 31, tzinfo=timezone.utc),
    site_url="https://jobs.example.com",
    auto_posting=True,
    contact_email="hr@staff.example",
    webhook_secret="fixture-secret",
    former_secrets=("retired-fixture-secret",),
    export_key="fixture-export-key",
)
EXAMPLE_COMPANY = "Quorvane Freight"


def read_table(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    """Read an input table from a folder or warehouse."""
    return (
        data.read(name)
        if isinstance(data, Warehouse)
        else tables.read_table(spark, data, name)
    )


def read_tables(spark: SparkSession, data: DataSource, *names: str) -> list[DataFrame]:
    """Read input tables in the given order, from a single snapshot if `data` is a warehouse."""
    if isinstance(data, Warehouse):
        return list(map(data.snapshot().read, names))
    return [tables.read_table(spark, data, name) for name in names]


def trial_warehouse(
    spark: SparkSession, data: DataSource, with_site: bool = False
) -> Warehouse:
    """Create a scratch warehouse backed by the input tables, optionally containing a site folder."""
    root = new_scratch_path(spark, "warehouse")
    site_dir = f"{root}/site" if with_site else None
    if isinstance(data, Warehouse):
        return data.fork(root, site_dir)
    return Warehouse(spark, root, data, site_dir)
