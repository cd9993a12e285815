"""Run streaming queries that apply each micro-batch to the warehouse exactly once.

These streams use no watermarks, because they must not drop late rows or evict old state. State is
therefore kept in warehouse tables, where it can grow with the data and where joins can split
skewed keys. Only daily aggregates are kept in Spark's state store.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.sources import files
from hireloom.sources.scratch import materialize, scratch_scope
from hireloom.sources.tables import stream_files, stream_table
from hireloom.sources.topics import Topic
from hireloom.sources.warehouse import ConcurrentUpdateError, Transaction, Warehouse

# Maximum retries for a batch whose tables were modified concurrently by another job.
MAX_RETRIES = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """A stream's trigger interval and micro-batch size limit.

    Attributes:
        every: A processing-time interval such as "5 minutes". If unset, the stream processes all
            available files and then stops.
        files_per_batch: The maximum number of files per input in each batch.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def clock(self, as_of: datetime) -> Callable[[], datetime]:
        """Return a clock starting at `as_of` that advances only with a processing-time trigger."""
        start_time = time.monotonic()
        return lambda: as_of + timedelta(
            seconds=time.monotonic() - start_time if self.every else 0
        )


AVAILABLE_NOW = TriggerConfig()


def read_input_stream(
    warehouse: Warehouse, table: str, pace: TriggerConfig
) -> DataFrame:
    """Stream an input table as its files arrive in the source directory."""
    return stream_table(warehouse.spark, warehouse.source, table, pace.files_per_batch)


def read_change_stream(
    warehouse: Warehouse, topic: Topic, pace: TriggerConfig
) -> DataFrame:
    """Stream a topic's source rows with a `change` of +1, plus the deltas from its outbox."""
    _retry_on_conflict(
        lambda: warehouse.run(topic.subscribe), f"the subscription to {topic.name}"
    )
    source_df = topic.signed(read_input_stream(warehouse, topic.table, pace), 1)
    outbox_glob = f"{files.literal(warehouse.root)}/{topic.outbox}/sent/*.parquet"
    outbox_df = stream_files(
        warehouse.spark, outbox_glob, source_df.schema, pace.files_per_batch
    )
    return source_df.union(outbox_df)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas; `demultiplex_batch` splits a batch back out."""
    wrapped_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        wrapped_dfs,
    )


def demultiplex_batch(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a multiplexed batch."""
    return batch.filter(F.col(name).isNotNull()).select(f"{name}.*")


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    pace: TriggerConfig,
    aggregated: bool = False,
) -> StreamingQuery:
    """Start a streaming query that applies each batch in its own transaction.

    The batch ID is committed atomically with its changes. If Spark replays a batch after a restart,
    it is either already committed and skipped, or had no effect and runs again. The checkpoint is
    stored in the warehouse, since the two are only valid together.

    Set `aggregated` for streaming aggregations, whose batches hold new totals for changed groups.
    """
    marker_key = f"stream/{name}"

    def apply_once(tx: Transaction, batch: DataFrame, batch_id: int) -> None:
        if batch_id > tx.marks.get(marker_key, -1):
            apply_batch(tx, batch)
            tx.marks[marker_key] = batch_id

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Reading a batch updates Spark's state, so read it exactly once, even if it is skipped.
            batch = materialize(batch) if aggregated else batch
            _retry_on_conflict(
                lambda: warehouse.run(apply_once, batch, batch_id),
                f"batch {batch_id} of {name}",
            )

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def _retry_on_conflict(operation: Callable[[], object], description: str) -> object:
    for _ in range(MAX_RETRIES):
        try:
            return operation()
        except ConcurrentUpdateError as error:
            log.warning("Redoing %s. %s", description, error)
    return operation()


class ChainedQuery:
    """An upstream query and its downstream consumer, managed like a single `StreamingQuery`.

    They run concurrently with a processing-time trigger, and sequentially with `availableNow`.
    """

    def __init__(
        self,
        first: StreamingQuery,
        start_second: Callable[[], StreamingQuery],
        pace: TriggerConfig,
    ) -> None:
        self._first = first
        self._second = cache(start_second)
        self._is_lasting = bool(pace.every)
        if self._is_lasting:
            self._second()

    def awaitTermination(self) -> None:
        """Wait for both queries to terminate, raising the error if either fails."""
        while not self._first.awaitTermination(1):
            if self._is_lasting and (error := self._second().exception()):
                self._first.stop()
                raise error
        self._second().awaitTermination()

    def processAllAvailable(self) -> None:
        """Block until both queries have processed all available data."""
        self._first.processAllAvailable()
        self._second().processAllAvailable()

    def stop(self) -> None:
        """Stop the first query, and the second if it has started."""
        self._first.stop()
        if self._second.cache_info().currsize:
            self._second().stop()
