"""Incremental table reads, so that a job's cost scales with the amount of new data.

Each consumer has a bookmark listing the files it has processed. The bookmark is committed together
with the job's output, so each file is processed exactly once, regardless of the age of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hireloom.sources import files
from hireloom.sources.footers import validate_file_schemas
from hireloom.sources.tables import SchemaError
from hireloom.sources.warehouse import Transaction


def read_new_rows(tx: Transaction, name: str, consumer: str) -> DataFrame | None:
    """Read the table files the consumer has not yet processed, or return None if there are none."""
    paths = files.list_input_files(tx.read(name)) if tx.has(name) else []
    new_paths = claim_new_paths(tx, f"read/{name}/{consumer}", paths)
    return (
        tx.read(name, only=None if new_paths == paths else new_paths)
        if new_paths
        else None
    )


def claim_new_paths(tx: Transaction, bookmark_key: str, paths: list[str]) -> list[str]:
    """Return the paths not yet in the bookmark, and update the bookmark to `paths`."""
    processed_paths = tx.file_list(tx.marks.get(bookmark_key))
    if set(paths) != processed_paths:
        tx.marks[bookmark_key] = tx.store_file_list(paths)
    return [path for path in paths if path not in processed_paths]


def check_deliveries(tx: Transaction, names: Sequence[str]) -> None:
    """Validate the schemas of these input tables' new files, writing nothing unless all pass."""
    if missing := [name for name in names if not tx.has(name)]:
        raise SchemaError(f"The input table {missing[0]} is missing")
    unchecked_paths = {
        name: set(tx.source_files(name)) - tx.file_list(tx.marks.get(f"checked/{name}"))
        for name in names
    }
    validate_file_schemas(tx.spark, unchecked_paths)
    for name in filter(unchecked_paths.get, names):
        tx.marks[f"checked/{name}"] = tx.store_file_list(tx.source_files(name))
