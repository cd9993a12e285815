"""Commit changes to multiple Parquet tables atomically.

Plain Parquet can't be updated in place, so every write goes to a new directory. A small version
file lists the paths of each table, and creating the next version file is the only step visible to
readers. A job that fails partway leaves the previous version intact. Nothing is ever deleted.

Every file delivered to an input table's source directory is part of that table, regardless of how
jobs have modified the table before. Each table tracks which source files it has already ingested.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from threading import Lock
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.joins import lacking, matching, anti_join_history
from hireloom.session import prepare_session
from hireloom.settings import FEED_PATH
from hireloom.sources import feed_files, files
from hireloom.sources.layouts import get_table_layout
from hireloom.sources.schemas import TABLE_SCHEMAS
from hireloom.sources.tables import SchemaError, read_table, create_local_df, table_path

MAX_PARALLEL_WRITES = 6
# Files committed under this prefix are then moved to a `sent` directory for streams to consume.
OUTBOXES = "outboxes"

Result = TypeVar("Result")
log = logging.getLogger(__name__)
_publish_lock = Lock()


class ConcurrentUpdateError(RuntimeError):
    """Another job modified a table that this job used. Nothing was committed; retry the job."""


class OverwrittenInputError(RuntimeError):
    """An input file was overwritten after a job read it. Deliver new rows as new files."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema and data locations.

    `paths` are directories or individual files. `taken_in` points to a manifest of the source files
    they cover. If `base` is set, the files are stored in `column=value` partitions under it.
    """

    columns: dict[str, str] = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)
    taken_in: str | None = None
    base: str | None = None

    def columns_with(self, df: DataFrame) -> dict[str, str]:
        """Return the schema merged with that of `df`, allowing new columns but no type changes."""
        for name, dtype in df.dtypes:
            if self.columns.get(name, dtype) != dtype:
                raise SchemaError(
                    f"{name} is stored as {self.columns[name]}, not {dtype}"
                )
        return self.columns | dict(df.dtypes)


@dataclass
class Version:
    """Metadata for the tables that jobs have written, along with the jobs' progress markers."""

    tables: dict[str, TableMetadata] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    number: int = 0

    def changes_since(self, base: Version) -> Version:
        """Return only the tables and markers that differ from an earlier version."""
        return Version(
            {
                name: table
                for name, table in self.tables.items()
                if table != base.tables.get(name)
            },
            {
                name: value
                for name, value in self.marks.items()
                if value != base.marks.get(name)
            },
        )

    def names(self) -> set[str]:
        """Return the names of all tables and markers."""
        return {*self.tables, *self.marks}


class Snapshot:
    """All tables as of one version. Tables no job has written come from the source directory."""

    def __init__(self, spark: SparkSession, source: str, version: Version) -> None:
        self.spark = spark
        self.source = source
        self.marks = dict(version.marks)
        self._tables = dict(version.tables)
        self._delivered: dict[str, DataFrame | None] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists in the warehouse or the source directory."""
        return self._written(name) is not None or self._source_rows(name) is not None

    def holds_files(self, name: str) -> bool:
        """Return whether the name refers to a feed, export or model rather than a table."""
        table = self._written(name)
        return table is not None and not table.columns

    def paths(self, name: str) -> list[str]:
        """Return the directories and files of a table, feed, export or model."""
        table = self._written(name) or TableMetadata()
        ingested = self.file_list(table.taken_in)
        return [
            *table.paths,
            *(path for path in self.source_files(name) if path not in ingested),
        ]

    def source_files(self, name: str) -> list[str]:
        """Return an input table's source files as first listed by this snapshot."""
        source_df = self._source_rows(name)
        return [] if source_df is None else files.list_input_files(source_df)

    def file_list(self, manifest: str | None) -> set[str]:
        """Return the paths in a manifest from `Transaction.store_file_list`; empty for None."""
        sizes = (
            json.loads(files.read_first_line(self.spark, manifest)) if manifest else {}
        )
        for path, size in sizes.items():
            if (
                size
                and files.exists(self.spark, path)
                and files.size(self.spark, path) != size
            ):
                raise OverwrittenInputError(f"{path} has changed since it was read")
        return set(sizes)

    def read(self, name: str, only: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the current or historical files in `only`."""
        if self.holds_files(name):
            raise TypeError(f"{name} isn't a table; ask for its paths instead")
        if not self.has(name):
            raise KeyError(f"No table named {name} has been written or delivered")
        if only is None and self._written(name) is None:
            return self._source_rows(name)
        table = self._current(name)
        return self._scan(table, self.paths(name) if only is None else only).select(
            *table.columns
        )

    def read_or_empty(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame if missing. Input tables need no `schema`."""
        if self.has(name):
            return self.read(name)
        return create_local_df(self.spark, [], schema or TABLE_SCHEMAS[name])

    def not_in(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Anti-join `df` against the table, returning the rows with new keys."""
        if not self.has(name):
            return df
        return anti_join_history(
            df,
            get_table_layout(name).narrow(self.read(name), df, key_cols[0]),
            key_cols,
        )

    def version(self) -> Version:
        """Return the current table metadata and markers as a `Version`."""
        return Version(dict(self._tables), dict(self.marks))

    def _written(self, name: str) -> TableMetadata | None:
        return self._tables.get(name)

    def _source_rows(self, name: str) -> DataFrame | None:
        """Return the source DataFrame, memoized to pin its file listing against later arrivals."""
        if name not in self._delivered:
            exists = name in TABLE_SCHEMAS and files.exists(
                self.spark, table_path(self.source, name)
            )
            self._delivered[name] = (
                read_table(self.spark, self.source, name) if exists else None
            )
        return self._delivered[name]

    def _current(self, name: str) -> TableMetadata:
        return self._written(name) or TableMetadata(
            dict(self.read(name).dtypes) if self.has(name) else {}
        )

    def _scan(self, table: TableMetadata, paths: Sequence[str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in table.columns.items())
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if table.base is not None:
            reader = reader.option("basePath", table.base)
        return reader.parquet(*map(files.literal, paths))


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes.

    Writes to different tables run concurrently in the background. Each returns a future of the
    written rows: call `.result()` to reuse them without recomputation.
    """

    def __init__(
        self, warehouse: Warehouse, version: Version, pool: ThreadPoolExecutor
    ) -> None:
        super().__init__(warehouse.spark, warehouse.source, version)
        self._root = warehouse.root
        self._pool = pool
        self._pending: dict[str, Future] = {}
        self._gathered: dict[str, list[tuple[DataFrame, Callable]]] = {}
        self.used: set[str] = set()

    def replace(
        self, name: str, df: DataFrame, only: Sequence[str] | None = None
    ) -> Future[DataFrame]:
        """Overwrite the table with `df`, or replace just the files listed in `only`."""
        retained_paths = []
        if only is not None:
            retained_paths = self._paths_without(
                self.paths(name), files.list_input_files(self.read(name)), set(only)
            )
        table = TableMetadata(dict(df.dtypes), retained_paths, self._take_in(name))
        return self._start(name, lambda: self._write(name, df, table))

    def append(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Append rows without rewriting existing ones, where any new columns read as null."""
        current = self._current(name)
        table = replace(current, columns=current.columns_with(df))
        return self._start(name, lambda: self._write(name, df, table))

    def append_new(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> Future[DataFrame]:
        """Append only rows whose key isn't in the table, making reruns idempotent."""
        return self.append(name, self.not_in(name, df, key_cols))

    def rewrite(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files containing any of the keys by applying `transform` to all their rows.

        The table's other files are left unchanged. `transform` runs in the background, so it must
        not use the transaction.
        """
        if name in self._gathered:
            self._gathered[name].append((keys, transform))
            return
        current = self._current(name)
        paths = self.paths(name)
        manifest = self._take_in(name)

        def rewrite_files() -> None:
            existing_df = self._scan(current, paths)
            matched_files = set()
            if paths:
                key_files_df = existing_df.select(*keys.columns, "_metadata.file_path")
                key_files_df = get_table_layout(name).narrow(
                    key_files_df, keys, keys.columns[0]
                )
                matched_df = (
                    matching(key_files_df, keys, keys.columns)
                    .select("file_path")
                    .distinct()
                )
                matched_files = {
                    files.from_uri(row.file_path) for row in matched_df.collect()
                }
            updated_df = transform(self._scan(current, sorted(matched_files)))
            if matched_files or not updated_df.isEmpty():
                retained_paths = self._paths_without(
                    paths, files.list_input_files(existing_df), matched_files
                )
                self._write(
                    name,
                    updated_df,
                    TableMetadata(
                        current.columns_with(updated_df), retained_paths, manifest
                    ),
                )

        self._start(name, rewrite_files)

    @contextmanager
    def one_rewrite(self, name: str) -> Iterator[None]:
        """Defer a table's rewrites until the block exits, then apply them in order in one pass.

        All rewrites must use the same key columns. Reads inside the block don't see these changes.
        """
        self._gathered[name] = []
        try:
            yield
        finally:
            rewrites = self._gathered.pop(name)

        def apply_transforms(df: DataFrame) -> DataFrame:
            for _, transform in rewrites:
                df = transform(df)
            return df

        if rewrites:
            all_keys = reduce(DataFrame.unionByName, (keys for keys, _ in rewrites))
            self.rewrite(name, all_keys, apply_transforms)

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert or replace whole rows by key. `df` is evaluated more than once."""

        def merge(existing_df: DataFrame) -> DataFrame:
            return lacking(existing_df, df, key_cols).unionByName(
                df, allowMissingColumns=True
            )

        if self.has(name):
            self.rewrite(name, df.select(*key_cols), merge)
        else:
            self.replace(name, df)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows matching any of the keys, if the table exists."""
        if self.has(name):
            self.rewrite(
                name, keys, lambda existing_df: lacking(existing_df, keys, keys.columns)
            )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str, keep_others: bool = True
    ) -> None:
        """Write `df` partitioned by `partition_col`, overwriting the partitions it contains."""
        current = self._written(name) or TableMetadata()
        output_dir = self.new_folder(name)
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            output_dir
        )
        new_paths = files.glob(self.spark, f"{output_dir}/{partition_col}=*")
        paths = [*current.paths, *new_paths] if keep_others else new_paths
        path_by_partition = {path.rsplit("/", 1)[1]: path for path in paths}
        self._tables[name] = TableMetadata(
            dict(df.dtypes),
            list(path_by_partition.values()),
            base=f"{self._root}/{name}",
        )

    def new_folder(self, name: str) -> str:
        """Return a unique output directory. Pass non-Parquet output to `attach` once complete."""
        return f"{self._root}/{name}/write=w{uuid4().hex}"

    def attach(self, name: str, directories: Sequence[str]) -> None:
        """Register directories of XML, CSV or model files to be committed under a name."""
        self._tables[name] = TableMetadata(paths=list(directories))

    def store_file_list(self, paths: Sequence[str]) -> str:
        """Write a file manifest and return its path, so version files needn't repeat the list."""
        manifest = f"{self._root}/_file_lists/{uuid4().hex}.json"
        # Single-file tables are prone to being overwritten, so record their size to detect it.
        table_paths = {table_path(self.source, name) for name in TABLE_SCHEMAS}
        sizes = {
            path: files.size(self.spark, path) if path in table_paths else 0
            for path in paths
        }
        files.create(self.spark, manifest, json.dumps(sizes))
        return manifest

    def version(self) -> Version:
        """Wait for pending writes and return the resulting state. Re-raises any write failure."""
        for future in self._pending.values():
            future.result()
        return super().version()

    def _written(self, name: str) -> TableMetadata | None:
        self.used.add(name)
        if name in self._pending:
            self._pending[name].result()
        return super()._written(name)

    def _take_in(self, name: str) -> str | None:
        """Return a manifest covering the table's visible source files, writing one if needed."""
        manifest = (self._written(name) or TableMetadata()).taken_in
        source_files = self.source_files(name)
        is_current = self.file_list(manifest).issuperset(source_files)
        return manifest if is_current else self.store_file_list(source_files)

    @staticmethod
    def _paths_without(
        paths: list[str], all_files: list[str], excluded: set[str]
    ) -> list[str]:
        """Exclude files from `paths`, expanding affected directories into their remaining files."""

        def get_parent_dirs(file_path: str) -> set[str]:
            return {file_path.rsplit("/", depth)[0] for depth in (1, 2)}

        affected_dirs = set().union(*map(get_parent_dirs, excluded)).intersection(paths)
        expanded = (path for path in all_files if get_parent_dirs(path) & affected_dirs)
        return [
            path
            for path in (*paths, *expanded)
            if path not in affected_dirs and path not in excluded
        ]

    def _start(self, name: str, write_fn: Callable[[], Result]) -> Future[Result]:
        self._pending[name] = self._pool.submit(
            inheritable_thread_target(self.spark)(write_fn)
        )
        return self._pending[name]

    def _write(self, name: str, df: DataFrame, table: TableMetadata) -> DataFrame:
        """Write `df` to a new directory, add it to the table's paths and read it back."""
        output_dir = self.new_folder(name)
        get_table_layout(name).write(df, output_dir)
        base_path = f"{self._root}/{name}" if get_table_layout(name).folders else None
        self._tables[name] = replace(
            table, paths=[*table.paths, output_dir], base=base_path
        )
        return self.spark.read.schema(df.schema).parquet(output_dir)


class Warehouse:
    """The versioned tables of one deployment.

    Args:
        spark: The Spark session to use.
        root: The directory for all job output.
        source: The read-only directory of input tables. Its files must be immutable, so every
            delivery needs a new file name.
        site: The directory served by the careers site. If set, each feed is also published there.
    """

    def __init__(
        self, spark: SparkSession, root: str, source: str, site: str | None = None
    ) -> None:
        self.spark = prepare_session(spark)
        self.root = files.qualify_path(spark, str(root))
        self.source = files.qualify_path(spark, str(source))
        self.site = site and files.qualify_path(spark, str(site))
        self.versions = f"{self.root}/_versions"
        self._origin = Version()
        self._newest_seen = 0
        self._is_draft = False

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        return Snapshot(self.spark, self.source, self._latest())

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes in the block as one version, or none if an error occurs.

        Jobs may run concurrently, as long as none modifies a table that another reads or writes.
        """
        base = self._latest()
        with ThreadPoolExecutor(MAX_PARALLEL_WRITES) as pool:
            tx = Transaction(self, base, pool)
            yield tx
            changes = tx.version().changes_since(base)
        self._publish(changes, base, tx.used)

    def run(self, plan: Callable[..., Result], *args: Any, **kwargs: Any) -> Result:
        """Run a plan in its own transaction."""
        with self.transaction() as tx:
            return plan(tx, *args, **kwargs)

    @contextmanager
    def draft(self, name: str) -> Iterator[Warehouse]:
        """Stage several transactions, invisible to readers, then commit them as one version.

        An interrupted draft of the same name resumes with its completed transactions. It starts
        over if another job has since modified an input table or a table the draft wrote.
        """
        base = latest = self._latest()
        if previous_draft := files.find_last_match(
            self.spark, f"{self.root}/_drafts/{name}-from-*"
        ):
            previous_base = self._version(int(previous_draft.rsplit("-", 1)[1]))
            staged = (
                self._draft(name, previous_base)._latest().changes_since(previous_base)
            )
            if (
                latest.changes_since(previous_base)
                .names()
                .isdisjoint({*TABLE_SCHEMAS, *staged.names()})
            ):
                base = previous_base
        draft = self._draft(name, base)
        yield draft
        self._publish(draft._latest().changes_since(base), base, set(TABLE_SCHEMAS))

    def fork(self, root: str, site: str | None = None) -> Warehouse:
        """Create a temporary warehouse initialized with this one's current input tables."""
        tables = self._latest().tables
        fork = Warehouse(self.spark, root, self.source, site)
        fork._origin = Version(
            {name: tables[name] for name in tables.keys() & TABLE_SCHEMAS.keys()}
        )
        return fork

    def superseded_paths(self, name: str) -> list[str]:
        """List a table's warehouse paths that its latest version doesn't reference, for cleanup.

        This includes the uncommitted output of running jobs, so call it only when none is running.
        """
        referenced = set(self._latest().tables.get(name, TableMetadata()).paths)
        partially_referenced = {path.rsplit("/", 1)[0] for path in referenced}
        unreferenced = []
        for write_dir in files.glob(self.spark, f"{self.root}/{name}/write=*"):
            candidates = [write_dir]
            if write_dir in partially_referenced:
                candidates = files.glob(self.spark, f"{write_dir}/[^_.]*")
            unreferenced.extend(path for path in candidates if path not in referenced)
        return unreferenced

    def _draft(self, name: str, base: Version) -> Warehouse:
        draft = Warehouse(self.spark, self.root, self.source)
        draft.versions, draft._origin = (
            f"{self.root}/_drafts/{name}-from-{base.number:010d}",
            base,
        )
        draft._is_draft = True
        return draft

    def _latest(self) -> Version:
        """Load the latest version. Only the first call lists files; later calls probe forward."""
        number = self._newest_seen
        if not number and (
            latest_file := files.find_last_match(self.spark, f"{self.versions}/v*.json")
        ):
            number = int(latest_file.removeprefix("v").removesuffix(".json"))
        while files.exists(self.spark, self._version_file(number + 1)):
            number += 1
        self._newest_seen = number
        return self._version(number)

    def _version(self, number: int) -> Version:
        if number == 0:
            return self._origin
        metadata = json.loads(
            files.read_first_line(self.spark, self._version_file(number))
        )
        tables = {
            name: TableMetadata(**table) for name, table in metadata["tables"].items()
        }
        return Version(tables, metadata["marks"], number)

    def _version_file(self, number: int) -> str:
        return f"{self.versions}/v{number:010d}.json"

    def _publish(self, changes: Version, base: Version, read_set: set[str]) -> None:
        """Commit changes on top of the latest version, unless a concurrent update conflicts."""
        while changes.names():
            latest = self._latest()
            if conflicts := latest.changes_since(base).names() & (
                read_set | changes.names()
            ):
                raise ConcurrentUpdateError(
                    f"Changed meanwhile: {', '.join(sorted(conflicts))}"
                )
            number = latest.number + 1
            merged = Version(
                latest.tables | changes.tables, latest.marks | changes.marks, number
            )
            with _publish_lock, suppress(FileExistsError):
                files.create(
                    self.spark, self._version_file(number), json.dumps(asdict(merged))
                )
                log.info(
                    "%s: %s",
                    self._version_file(number),
                    ", ".join(sorted(changes.names())),
                )
                break
        # Runs even without changes, so the next job finishes any interrupted post-commit steps.
        for name, table in ({} if self._is_draft else self._latest().tables).items():
            if name.startswith(f"{OUTBOXES}/"):
                files.move_into(self.spark, table.paths, f"{self.root}/{name}/sent")
            elif name == "feed" and self.site:
                feed_files.publish_document(
                    self.spark, table.paths, f"{self.site}/{FEED_PATH}"
                )
