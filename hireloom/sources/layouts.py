"""Parquet table layouts that enable data skipping for key lookups.

Rows are sorted by key and written in small row groups and pages, so min/max statistics let a scan
skip most of them. Secondary lookup columns get a Bloom filter in each row group. `key_filter`
builds the predicates that take advantage of both. Rows per file are also capped, because updating
a row rewrites its whole file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hireloom.operators.joins import narrow

GROUP_ROWS = 5_000
PAGE_ROWS = 250
# Low enough that a lookup of a few hundred keys still skips 90% of row groups.
BLOOM_FALSE_POSITIVES = 1e-4


@dataclass(frozen=True)
class TableLayout:
    """A table's sort key, additional Bloom filter columns and partition columns."""

    key: str | None = None
    also_found_by: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()
    file_rows: int = 1_000_000

    @property
    def searchable(self) -> tuple[str, ...]:
        """The columns that support data skipping."""
        return tuple(filter(None, (self.key, *self.also_found_by)))

    def write(self, rows: DataFrame, output_dir: str) -> None:
        """Write rows to a new directory, sorting within partitions to avoid a shuffle."""
        if self.key:
            rows = rows.sortWithinPartitions(*self.folders, self.key)
        writer = rows.write.partitionBy(*self.folders)
        if self.searchable:
            writer.option("maxRecordsPerFile", self.file_rows)
            writer.option("parquet.block.row.count.limit", GROUP_ROWS)
            writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        for column in self.searchable:
            writer.option(f"parquet.bloom.filter.enabled#{column}", True)
            writer.option(f"parquet.bloom.filter.expected.ndv#{column}", GROUP_ROWS)
            writer.option(f"parquet.bloom.filter.fpp#{column}", BLOOM_FALSE_POSITIVES)
        writer.parquet(output_dir)

    def narrow(self, table_df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
        """Push the lookup keys down into the scan if the column supports data skipping."""
        return (
            narrow(table_df, keys_df, column) if column in self.searchable else table_df
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition rows evenly, by partition columns or by key range."""
        if self.key and not self.folders:
            return rows.repartitionByRange(*self.searchable)
        return rows.hint("rebalance", *self.folders)


LAYOUTS = {
    "jobs": TableLayout("job_id", file_rows=25_000),
    "postings": TableLayout(
        "job_id", ("posting_id", "board_job_id"), file_rows=100_000
    ),
    "applied_saves": TableLayout("job_id", file_rows=100_000),
    "api_outbox": TableLayout("job_id"),
    "api_answers": TableLayout("job_id", ("response_id",)),
    "posting_attempts": TableLayout("posting_id", file_rows=100_000),
    "feed_index": TableLayout("reference", file_rows=100_000),
    # Keep applicants in arrival order so that reports can skip data by time range.
    "applicants": TableLayout(also_found_by=("applicant_id", "job_id")),
    "application_keys": TableLayout("digest", folders=("bucket",)),
    "applicant_resumes": TableLayout("resume_url", ("event_id",), file_rows=100_000),
}


def get_table_layout(name: str) -> TableLayout:
    """Return a table's layout, falling back to Spark's defaults."""
    return LAYOUTS.get(name, TableLayout())
