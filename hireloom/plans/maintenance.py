"""Table maintenance jobs that keep lookups and updates fast."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from hireloom.plans import application_keys, feed
from hireloom.sources import files, increments
from hireloom.sources.layouts import LAYOUTS, get_table_layout
from hireloom.sources.tables import create_local_df
from hireloom.sources.warehouse import Transaction, Warehouse

# Input tables whose rows are looked up and updated by job id in streaming queries.
CLUSTERED_INPUTS = ("jobs", "postings")


def compact_table(tx: Transaction, table: str) -> None:
    """Rewrite a table as evenly sized files, with non-overlapping key ranges if it has a key."""
    metadata = tx.version().tables.get(table)
    if table == application_keys.TABLE:
        application_keys.catch_up(tx, afresh=True)
    elif metadata is not None and metadata.base is not None:
        raise ValueError(f"{table} is divided by day, and every day is written whole")
    else:
        tx.replace(table, get_table_layout(table).cluster(tx.read(table)))


def merge_small_files(tx: Transaction, table: str | None = None) -> DataFrame:
    """Merge small batch output files in one keyed table or the feed, or by default in all of them.

    Every lookup opens every file, so the file count must not grow with the batch count. Unlike full
    compaction, this skips files that are at least half full, so write volume doesn't grow with
    table size. Returns each `table_name` with its number of `merged_files`.
    """
    table_names = ["feed", *LAYOUTS]
    if table is not None and table not in table_names:
        raise ValueError(f"No job searches {table} by key; compact it instead")
    merged_counts = [
        (name, feed.merge_segments(tx) if name == "feed" else _compact_files(tx, name))
        for name in filter(tx.has, [table] if table else table_names)
    ]
    return create_local_df(
        tx.spark, merged_counts, "table_name string, merged_files bigint"
    )


def _compact_files(tx: Transaction, name: str) -> int:
    layout = get_table_layout(name)
    table_df = tx.read(name)
    if len(paths := files.list_input_files(table_df)) < 2:
        return 0
    # Safe to collect: one row per file, with counts read from the file footers.
    file_stats = (
        table_df.select("_metadata.file_path").groupBy("file_path").count().collect()
    )
    row_counts = Counter({files.from_uri(uri): rows for uri, rows in file_stats})
    partition_by_path = {
        path: path.split("/")[-2] if layout.folders else None
        for path in paths
        if 2 * row_counts[path] < layout.file_rows
    }
    files_per_partition = Counter(partition_by_path.values())
    if small_files := [
        path
        for path, partition in partition_by_path.items()
        if files_per_partition[partition] > 1
    ]:
        rows = tx.read(name, only=small_files)
        # Deduplicate: a key is appended again whenever its applicant's file is rewritten.
        rows = rows.distinct() if name == application_keys.TABLE else rows
        num_partitions = (
            sum(row_counts[path] for path in small_files) // layout.file_rows + 1
        )
        tx.replace(
            name,
            rows.repartitionByRange(
                num_partitions, *layout.folders, *layout.searchable
            ),
            small_files,
        )
    return len(small_files)


def cluster_deliveries(tx: Transaction) -> None:
    """Copy newly delivered jobs and postings into files clustered by job id.

    Source files may be unsorted, so every lookup would otherwise have to scan them in full.
    """
    for name in CLUSTERED_INPUTS:
        layout = get_table_layout(name)
        active_paths = set(tx.paths(name))
        new_paths = active_paths.intersection(
            increments.claim_new_paths(tx, f"clustered/{name}", tx.source_files(name))
        )
        if new_paths and new_paths == active_paths:
            tx.replace(name, layout.cluster(tx.read(name)))
        elif new_paths:
            tx.rewrite(
                name,
                tx.read(name, only=sorted(new_paths)).select(layout.key),
                layout.cluster,
            )


def list_superseded(warehouse: Warehouse) -> DataFrame:
    """List each `table_name` and `path` referenced only by earlier versions, for storage cleanup.

    After an erasure, only these paths still hold the erased records. Call while no job is running.
    """
    table_names = sorted(warehouse.snapshot().version().tables)
    superseded = [
        (name, path)
        for name in table_names
        for path in warehouse.superseded_paths(name)
    ]
    return create_local_df(
        warehouse.spark, superseded, "table_name string, path string"
    )
